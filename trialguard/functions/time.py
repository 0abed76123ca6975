"""Time arithmetic that does not depend on the session time zone.

All instants are handled as UTC microseconds, so a job gives the same dates and texts
whatever ``spark.sql.session.timeZone`` the caller runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000

# ISO 8601 instant: date, 'T' or a space, hh:mm[:ss[.fraction]], optional offset.
_ISO_INSTANT = (
    r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::([0-5]\d)(?:[.,](\d{1,9}))?)?"
    r"(Z|z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?\z"
)


def minutes_between(start: Column, end: Column) -> Column:
    """``end - start`` in minutes as a double: whole microseconds, then seconds, then minutes."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return micros / F.lit(1_000_000.0) / F.lit(60.0)


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in hours as a double."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return micros / F.lit(1_000_000.0) / F.lit(3600.0)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_midnight(d: Column) -> Column:
    """00:00 UTC of a date, as an instant."""
    return F.timestamp_micros(F.unix_date(d).cast("long") * F.lit(_MICROS_PER_DAY))


def iso_utc_text(ts: Column) -> Column:
    """ISO 8601 text of an instant in UTC with microseconds and an explicit ``+00:00``."""
    micros = F.unix_micros(ts)
    day_micros = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    day = F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))
    secs = F.floor(day_micros / F.lit(1_000_000))
    return F.when(
        ts.isNotNull(),
        F.format_string(
            "%sT%02d:%02d:%02d.%06d+00:00",
            F.date_format(day, "yyyy-MM-dd"),
            F.floor(secs / 3600),
            F.floor(F.pmod(secs, F.lit(3600)) / 60),
            F.pmod(secs, F.lit(60)),
            F.pmod(day_micros, F.lit(1_000_000)),
        ),
    )


# The common exact form with microseconds and an explicit offset.
_ISO_EXACT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}[+-]\d{2}:\d{2}\z"
_ISO_EXACT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def parse_iso_instant(text: Column) -> Column:
    """Parse ISO 8601 text to an instant; text without an offset is UTC; anything else,
    impossible dates included, gives null rather than an error.

    Text in the common exact form (microseconds and an offset) is parsed by one formatter;
    only other text goes through the general field-by-field parse.
    """
    fast = F.when(text.rlike(_ISO_EXACT), F.try_to_timestamp(text, F.lit(_ISO_EXACT_PATTERN)))
    return F.coalesce(fast, _parse_iso_fields(text))


def _parse_iso_fields(text: Column) -> Column:
    """Field-by-field parse of any accepted ISO 8601 form."""

    def part(i: int) -> Column:
        return F.regexp_extract(text, _ISO_INSTANT, i)

    ok = text.rlike(_ISO_INSTANT)
    frac = F.rpad(F.substring(part(7), 1, 6), 6, "0")
    seconds = F.coalesce(F.nullif(part(6), F.lit("")), F.lit("00"))
    secs_decimal = F.concat(seconds, F.lit("."), frac).cast("decimal(8,6)")
    local = F.try_make_timestamp(
        part(1).cast("int"),
        part(2).cast("int"),
        part(3).cast("int"),
        part(4).cast("int"),
        part(5).cast("int"),
        secs_decimal,
        F.lit("UTC"),
    )
    off = part(8)
    off_digits = F.regexp_replace(off, r"[+\-:Zz]", "")
    off_minutes = F.when((off == "") | (F.upper(off) == "Z"), F.lit(0)).otherwise(
        (
            F.substring(off_digits, 1, 2).cast("int") * 60
            + F.coalesce(F.nullif(F.substring(off_digits, 3, 2), F.lit("")), F.lit("0")).cast("int")
        )
        * F.when(F.substring(off, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    )
    utc_micros = F.unix_micros(local) - off_minutes.cast("long") * F.lit(60_000_000)
    return F.when(ok & local.isNotNull(), F.timestamp_micros(utc_micros))
