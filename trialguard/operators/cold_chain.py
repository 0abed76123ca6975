"""Cold-chain breach detection over nested temperature logs.

A shipment row carries its whole logger series as ``array<struct<timestamp, temp_c>>``. All
work here stays inside that array with higher-order functions, so the rule is one projection
per row: no explode, no shuffle, no Python worker. Per series:

1. readings with a null timestamp or temperature are dropped (they do not break a run);
2. the rest are ordered by timestamp, equal instants keeping log order (sort on
   ``(timestamp, position)``);
3. each reading's excursion is ``lo - t`` below the range, ``t - hi`` above it, else 0; NaN
   counts as in range;
4. a run is a maximal block of consecutive out-of-range readings; only an in-range reading
   ends it, hot and cold readings merge and time gaps do not matter;
5. the winning run is the longest with a positive duration, the earliest on a tie.

Run boundaries are found by comparing each reading with its neighbours, and each run's peak
by a slice of its own readings, so the cost is linear in the log length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialguard.functions.rounding import round_half_even
from trialguard.functions.rows import FINGERPRINT, with_fingerprint
from trialguard.functions.time import minutes_between

_RUN_FIELDS = ("run_start", "run_end", "readings", "duration_minutes", "peak_excursion")


def range_bounds(required_temp_range: Column) -> tuple[Column, Column, Column]:
    """(lo, hi, usable): elements 1 and 2 of the range and whether both are present."""
    lo = F.get(required_temp_range, 0)
    hi = F.get(required_temp_range, 1)
    usable = required_temp_range.isNotNull() & lo.isNotNull() & hi.isNotNull()
    return lo, hi, usable


def excursion(temp_c: Column, lo: Column, hi: Column) -> Column:
    """Distance outside ``[lo, hi]``; 0 in range; NaN is treated as in range."""
    return (
        F.when(F.isnan(temp_c), F.lit(0.0))
        .when(temp_c < lo, lo - temp_c)
        .when(temp_c > hi, temp_c - hi)
        .otherwise(F.lit(0.0))
    )


def ordered_readings(log: Column, lo: Column, hi: Column) -> Column:
    """Kept readings in time order: ``array<struct<ts, pos, temp_c, exc, out, seq>>``.

    ``pos`` is the 1-based position in the log as landed, ``seq`` the 1-based position after
    ordering; ``out`` marks an out-of-range reading.
    """
    tagged = F.transform(
        log,
        lambda r, i: F.struct(
            r["timestamp"].alias("ts"), (i + 1).alias("pos"), r["temp_c"].alias("temp_c")
        ),
    )
    kept = F.filter(tagged, lambda r: r["ts"].isNotNull() & r["temp_c"].isNotNull())
    ordered = F.array_sort(kept)
    return F.transform(
        ordered,
        lambda r, i: F.struct(
            r["ts"].alias("ts"),
            r["pos"].alias("pos"),
            r["temp_c"].alias("temp_c"),
            excursion(r["temp_c"], lo, hi).alias("exc"),
            (
                ~F.isnan(r["temp_c"]) & ((r["temp_c"] < lo) | (r["temp_c"] > hi))
            ).alias("out"),
            (i + 1).alias("seq"),
        ),
    )


def excursion_runs(readings: Column) -> Column:
    """Runs of out-of-range readings from :func:`ordered_readings`, in time order:
    ``array<struct<run_start, run_end, readings, duration_minutes, peak_excursion>>``."""

    def out_at(seq0: Column) -> Column:
        return F.coalesce(F.get(readings, seq0)["out"], F.lit(False))

    starts = F.filter(readings, lambda r: r["out"] & ~out_at(r["seq"] - 2))
    ends = F.filter(readings, lambda r: r["out"] & ~out_at(r["seq"]))

    def run(s: Column, e: Column) -> Column:
        length = e["seq"] - s["seq"] + 1
        peak = F.array_max(F.transform(F.slice(readings, s["seq"], length), lambda r: r["exc"]))
        return F.struct(
            s["ts"].alias("run_start"),
            e["ts"].alias("run_end"),
            length.alias("readings"),
            minutes_between(s["ts"], e["ts"]).alias("duration_minutes"),
            peak.alias("peak_excursion"),
        )

    return F.zip_with(starts, ends, run)


def longest_run(runs: Column) -> Column:
    """The run with the largest positive duration, the earliest on a tie; null without one."""
    empty = F.struct(
        F.lit(None).cast("timestamp").alias("run_start"),
        F.lit(None).cast("timestamp").alias("run_end"),
        F.lit(0).alias("readings"),
        F.lit(0.0).alias("duration_minutes"),
        F.lit(0.0).alias("peak_excursion"),
    )
    best = F.aggregate(
        runs,
        empty,
        lambda acc, r: F.when(
            r["duration_minutes"] > acc["duration_minutes"],
            F.struct(*[r[f].alias(f) for f in _RUN_FIELDS]),
        ).otherwise(acc),
    )
    return F.when(best["run_start"].isNotNull(), best)


def breach_verdict(best: Column, usable: Column, threshold_minutes: float) -> Column:
    """Verdict struct of the cold-chain rule from the winning run (null when unusable)."""
    t = float(threshold_minutes)
    duration = F.coalesce(best["duration_minutes"], F.lit(0.0))
    peak = F.coalesce(best["peak_excursion"], F.lit(0.0))
    is_breach = duration >= F.lit(t)
    severity = (
        F.when(~is_breach, F.lit("none"))
        .when((duration >= F.lit(2 * t)) | (peak >= F.lit(5.0)), F.lit("critical"))
        .when((duration >= F.lit(1.5 * t)) | (peak >= F.lit(3.0)), F.lit("high"))
        .otherwise(F.lit("medium"))
    )
    verdict = F.struct(
        is_breach.alias("is_breach"),
        round_half_even(duration, 1).alias("breach_duration_minutes"),
        F.when(is_breach, round_half_even(peak, 2)).otherwise(F.lit(0.0)).alias("max_excursion_c"),
        severity.alias("severity"),
        F.when(is_breach, best["run_start"]).alias("breach_start"),
        F.when(is_breach, best["run_end"]).alias("breach_end"),
    )
    return F.when(usable, verdict)


VERDICT_COLUMNS = [
    "is_breach",
    "breach_duration_minutes",
    "max_excursion_c",
    "severity",
    "breach_start",
    "breach_end",
]


def with_runs(df: DataFrame, log: str = "temperature_log", temp_range: str = "required_temp_range") -> DataFrame:
    """Add ``_readings``, ``_runs`` and ``_usable`` columns (null arrays for unusable rows)."""
    lo, hi, usable = range_bounds(F.col(temp_range))
    usable = usable & F.col(log).isNotNull()
    readings = F.when(usable, ordered_readings(F.col(log), lo, hi))
    return (
        df.withColumn("_usable", usable)
        .withColumn("_readings", readings)
        .withColumn("_runs", excursion_runs(F.col("_readings")))
    )


def apply_cold_chain(
    df: DataFrame,
    threshold_minutes: float = 30.0,
    log: str = "temperature_log",
    temp_range: str = "required_temp_range",
) -> DataFrame:
    """``df`` plus the six verdict columns of the cold-chain rule, one row per input row."""
    staged = with_runs(df, log, temp_range)
    best = longest_run(F.col("_runs"))
    out = staged.withColumn("_verdict", breach_verdict(best, F.col("_usable"), threshold_minutes))
    return out.select(
        *df.columns, *[F.col("_verdict")[c].alias(c) for c in VERDICT_COLUMNS]
    )


# -- whole-table operators -------------------------------------------------------------------

def _distinct_rows(shipments: DataFrame) -> DataFrame:
    return with_fingerprint(shipments)


def cold_chain_breach(shipments: DataFrame, threshold_minutes: float = 30.0) -> DataFrame:
    """One verdict row per distinct shipments row: shipment_id, landed_at and the verdict."""
    judged = apply_cold_chain(_distinct_rows(shipments), threshold_minutes)
    return judged.select(FINGERPRINT, "shipment_id", "landed_at", *VERDICT_COLUMNS).distinct().drop(FINGERPRINT)


def reading_excursions(shipments: DataFrame) -> DataFrame:
    """One row per kept reading of each distinct usable shipments row, in time order."""
    staged = with_runs(_distinct_rows(shipments))
    narrow = staged.where(F.col("_usable")).select(
        FINGERPRINT, "shipment_id", "landed_at", "_readings"
    )
    return (
        narrow.dropDuplicates([FINGERPRINT])
        .select("shipment_id", "landed_at", F.explode("_readings").alias("r"))
        .select(
            "shipment_id",
            "landed_at",
            F.col("r.pos").alias("pos"),
            F.col("r.ts").alias("reading_ts"),
            F.col("r.temp_c").alias("temp_c"),
            F.col("r.seq").alias("seq"),
            F.col("r.exc").alias("excursion"),
        )
    )


def _runs_by_row(shipments: DataFrame) -> DataFrame:
    staged = with_runs(_distinct_rows(shipments))
    return (
        staged.where(F.col("_usable"))
        .select(FINGERPRINT, "shipment_id", "landed_at", "_runs")
        .dropDuplicates([FINGERPRINT])
        .drop(FINGERPRINT)
    )


def excursion_runs_table(shipments: DataFrame) -> DataFrame:
    """One row per excursion run of each distinct usable shipments row."""
    return _runs_by_row(shipments).select(
        "shipment_id", "landed_at", F.posexplode("_runs").alias("i", "run")
    ).select(
        "shipment_id",
        "landed_at",
        (F.col("i") + 1).alias("run_no"),
        *[F.col("run")[f].alias(f) for f in _RUN_FIELDS],
    )


def longest_excursion(shipments: DataFrame) -> DataFrame:
    """The winning run of each distinct shipments row that has a run of positive length."""
    best = _runs_by_row(shipments).select(
        "shipment_id", "landed_at", longest_run(F.col("_runs")).alias("best")
    )
    return best.where(F.col("best").isNotNull()).select(
        "shipment_id",
        "landed_at",
        F.col("best.run_start").alias("run_start"),
        F.col("best.run_end").alias("run_end"),
        F.col("best.duration_minutes").alias("duration_minutes"),
        F.col("best.peak_excursion").alias("peak_excursion"),
    )


def total_excursion_minutes(shipments: DataFrame) -> DataFrame:
    """All time spent in out-of-range runs per distinct usable shipments row."""
    runs = F.col("_runs")
    return _runs_by_row(shipments).select(
        "shipment_id",
        "landed_at",
        F.size(runs).alias("runs"),
        F.aggregate(runs, F.lit(0), lambda a, r: a + r["readings"]).alias("out_of_range_readings"),
        F.aggregate(runs, F.lit(0.0), lambda a, r: a + r["duration_minutes"]).alias(
            "total_run_minutes"
        ),
        F.aggregate(
            runs, F.lit(0.0), lambda a, r: F.greatest(a, r["duration_minutes"])
        ).alias("longest_run_minutes"),
    )


def reading_gap_audit(shipments: DataFrame) -> DataFrame:
    """Logger coverage per distinct shipments row with a log.

    All readings with a timestamp count (null temperatures included), ordered by time:
    reading count, largest gap, readings repeating an earlier instant and readings outside
    the transit window.
    """
    rows = _distinct_rows(shipments).where(F.col("temperature_log").isNotNull())
    stamps = F.array_sort(
        F.filter(
            F.transform(F.col("temperature_log"), lambda r: r["timestamp"]),
            lambda t: t.isNotNull(),
        )
    )
    n = F.size(F.col("temperature_log"))
    gaps = F.transform(
        F.slice(F.col("_ts"), 2, F.greatest(F.size(F.col("_ts")) - 1, F.lit(0))),
        lambda t, i: minutes_between(F.get(F.col("_ts"), i), t),
    )
    repeated = F.size(F.col("_ts")) - F.size(F.array_distinct(F.col("_ts")))
    ship, arrive = F.col("ship_timestamp"), F.col("actual_arrival")
    outside = F.when(
        ship.isNull() | arrive.isNull(), F.lit(0)
    ).otherwise(
        F.size(F.filter(F.col("_ts"), lambda t: (t < ship) | (t > arrive)))
    )
    audited = rows.withColumn("_ts", stamps).select(
        FINGERPRINT,
        "shipment_id",
        "landed_at",
        n.alias("readings"),
        F.when(F.size(F.col("_ts")) >= 2, F.array_max(gaps)).alias("max_gap_minutes"),
        repeated.alias("repeated_instants"),
        outside.alias("outside_transit"),
    )
    return audited.distinct().drop(FINGERPRINT)
