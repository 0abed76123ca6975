"""Labelled synthetic tables at any size, generated as Spark jobs.

Rows come from ``spark.range``; every value is a seeded hashed draw of (seed, row id,
field), so the output is the same at any partition count and survives task retries. Sites
are the only dimension; shipments and doses pick theirs by a drawn index joined to a
numbered site table. Labels describe what was injected:

* sites: ``at_risk`` (enrollment drawn at 20-55% of the healthy pace) and ``data_defect``
  (an actual count of -1);
* shipments: ``cold_chain_breach`` (one out-of-range span of 2 or more readings, at least
  45 minutes, 3-10 C outside the range) and ``data_defect`` (one reading of -999.0);
* dosing events: ``deviation`` (given 4-17 days off schedule) and ``data_defect`` (a null
  patient); the site flag fires on 80% of deviations and 2% of the rest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialguard.config import APPROVED_CARRIERS, DEPOTS
from trialguard.functions.draws import normal, uniform, uniform_between, weighted_choice
from trialguard.functions.rounding import round_half_even
from trialguard.functions.rows import ordered_position
from trialguard.functions.time import utc_date, utc_midnight

# Temperature profiles [lo, hi] and their shares of shipments.
PROFILES = [((2.0, 8.0), 0.6), ((15.0, 25.0), 0.3), ((-25.0, -15.0), 0.1)]
READING_MINUTES = 45
LOG_BLOCK = 128
DEFECT_READING = -999.0
_MICROS_PER_MINUTE = 60_000_000


def numbered(dim: DataFrame, order: list[str]) -> DataFrame:
    """``dim`` with a dense 0-based ``_idx`` in ``order``, which must make its rows unique."""
    return ordered_position(dim, order, "_idx")


def site_dimension(sites: DataFrame) -> DataFrame:
    """Distinct non-null site ids with one trial each: that of the latest landed row."""
    from trialguard.operators.history import latest_per_key

    rows = sites.where(F.col("site_id").isNotNull() & F.col("trial_id").isNotNull())
    return latest_per_key(rows.select("site_id", "trial_id", "landed_at", "batch_id"), "site_id").select(
        "site_id", "trial_id"
    )


def _pick(dim: DataFrame, facts: DataFrame, u: Column, order: list[str]) -> DataFrame:
    """Join each fact row to the dimension row at index floor(u * size)."""
    numbered_dim = numbered(dim, order)
    size = numbered_dim.count()
    if not size:
        raise ValueError("cannot generate rows for an empty dimension table")
    keyed = facts.withColumn("_idx", F.floor(u * F.lit(size)).cast("long"))
    return keyed.join(numbered_dim, "_idx").drop("_idx")


# -- sites ---------------------------------------------------------------------------------

def synth_sites(
    spark: SparkSession,
    n_sites: int,
    countries: DataFrame,
    n_trials: int = 40,
    seed: int = 42,
    at_risk_rate: float = 0.15,
    defect_rate: float = 0.01,
    as_of: dt.date = dt.date(2026, 6, 30),
    id_digits: int = 7,
) -> DataFrame:
    """Sites with enrollment drawn at a healthy or an at-risk pace, plus labels."""
    ids = spark.range(n_sites).withColumnRenamed("id", "n")
    key = F.col("n")

    def u(field: str) -> Column:
        return uniform(seed, key, field)

    target = (F.lit(20) + F.floor(u("target") * 181)).cast("int")
    start = F.date_sub(F.lit(as_of), (F.lit(60) + F.floor(u("start") * 481)).cast("int"))
    total = (F.lit(365) + F.floor(u("length") * 536)).cast("int")
    deadline = F.date_add(start, total)
    at_risk = u("at_risk") < at_risk_rate
    k = F.when(at_risk, uniform_between(0.2, 0.55, u("k"))).otherwise(uniform_between(0.85, 1.25, u("k")))
    elapsed = F.datediff(F.lit(as_of), start)
    pace_share = elapsed.cast("double") / total.cast("double")
    drawn = F.rint(target.cast("double") * pace_share * k)
    actual = F.least(F.greatest(drawn, F.lit(0.0)), target.cast("double")).cast("int")
    defect = u("defect") < defect_rate
    base = ids.select(
        F.format_string(f"SITE-%0{id_digits}d", key + 1).alias("site_id"),
        F.format_string("TRIAL-%04d", F.floor(u("trial") * n_trials) + 1).alias("trial_id"),
        target.alias("enrollment_target"),
        F.when(defect, F.lit(-1)).otherwise(actual).alias("enrollment_actual"),
        deadline.alias("enrollment_deadline"),
        start.alias("enrollment_start_date"),
        at_risk.alias("at_risk"),
        defect.alias("data_defect"),
        u("country").alias("_u_country"),
    )
    picked = _pick(countries.select("country").distinct(), base, F.col("_u_country"), ["country"])
    return picked.select(
        "site_id",
        "trial_id",
        "country",
        "enrollment_target",
        "enrollment_actual",
        "enrollment_deadline",
        "enrollment_start_date",
        "at_risk",
        "data_defect",
    )


# -- temperature logs ------------------------------------------------------------------------

def temperature_log(
    seed: int,
    key: Column,
    ship: Column,
    arrival: Column,
    lo: Column,
    hi: Column,
    inject: Column,
    threshold_minutes: float = 30.0,
) -> Column:
    """A logger series every 45 minutes from ``ship``: a clamped random walk around the
    range midpoint, with one out-of-range span when ``inject``.

    The walk is a fold over blocks of readings. Each reading is appended to its block's array
    only, so the time grows with a log's length, not with its square. The span of 2 to 5
    readings (never the last) lies 3-10 C outside the range, its side drawn per reading, and
    the walk resumes after it from where it stood.
    """
    transit = (F.unix_micros(arrival) - F.unix_micros(ship)) / F.lit(float(_MICROS_PER_MINUTE))
    n = F.greatest(F.floor(transit / READING_MINUTES), F.lit(2)).cast("int")
    base_len = max(int(threshold_minutes // READING_MINUTES) + 1, 2)
    span_len = F.least(F.lit(base_len) + F.floor(uniform(seed, key, "span_len") * 4).cast("int"), n - 1)
    span_start = F.floor(uniform(seed, key, "span_start") * (n - span_len)).cast("int")
    mid = (lo + hi) / 2.0

    def step(acc: Column, k: Column) -> Column:
        in_span = inject & (k >= span_start) & (k < span_start + span_len)
        hot = uniform(seed, key, "side", k) < 0.5
        offset = uniform_between(3.0, 10.0, uniform(seed, key, "offset", k))
        spike = F.when(hot, hi + offset).otherwise(lo - offset)
        move = uniform_between(-0.595, 0.595, uniform(seed, key, "walk", k))
        walked = F.least(F.greatest(acc["x"] + move + (mid - acc["x"]) * 0.1, lo), hi)
        value = F.when(in_span, spike).otherwise(walked)
        return F.struct(
            F.when(in_span, acc["x"]).otherwise(walked).alias("x"),
            F.concat(acc["vals"], F.array(value)).alias("vals"),
        )

    def standing(x: Column) -> Column:
        return F.struct(x.alias("x"), F.array().cast("array<double>").alias("vals"))

    def block(done: Column, first: Column) -> Column:
        readings = F.sequence(first, F.least(first + LOG_BLOCK, n) - 1)
        return F.concat(done, F.array(F.aggregate(readings, standing(F.element_at(done, -1)["x"]), step)))

    blocks = F.aggregate(F.sequence(F.lit(0), n - 1, F.lit(LOG_BLOCK)), F.array(standing(mid)), block)
    return F.transform(
        F.flatten(F.transform(blocks, lambda b: b["vals"])),
        lambda v, i: F.struct(
            F.timestamp_micros(
                F.unix_micros(ship) + i.cast("long") * F.lit(READING_MINUTES * _MICROS_PER_MINUTE)
            ).alias("timestamp"),
            round_half_even(v, 2).alias("temp_c"),
        ),
    )


def with_defect_reading(seed: int, key: Column, log: Column, defect: Column) -> Column:
    """Replace one drawn reading with the logger-malfunction value when ``defect``."""
    at = F.floor(uniform(seed, key, "defect_at") * F.size(log)).cast("int")
    return F.when(
        defect,
        F.transform(
            log,
            lambda r, i: F.when(
                i == at, F.struct(r["timestamp"].alias("timestamp"), F.lit(DEFECT_READING).alias("temp_c"))
            ).otherwise(r),
        ),
    ).otherwise(log)


def synth_temperature_logs(
    shipments: DataFrame, breach_rate: float = 0.08, threshold_minutes: float = 30.0, seed: int = 42
) -> DataFrame:
    """A logger series for each distinct shipments row with usable times and a two-bound
    range: shipment_id, landed_at, inject, log."""
    rng = F.col("required_temp_range")
    rows = shipments.where(
        F.col("ship_timestamp").isNotNull()
        & F.col("actual_arrival").isNotNull()
        & (F.col("actual_arrival") > F.col("ship_timestamp"))
        & (F.size(rng) == 2)
        & F.get(rng, 0).isNotNull()
        & F.get(rng, 1).isNotNull()
    ).dropDuplicates()
    key = F.xxhash64(F.col("shipment_id"), F.col("landed_at"), F.col("batch_id"))
    inject = uniform(seed, key, "inject") < breach_rate
    log = temperature_log(
        seed, key, F.col("ship_timestamp"), F.col("actual_arrival"), F.get(rng, 0), F.get(rng, 1),
        inject, threshold_minutes,
    )
    return rows.select("shipment_id", "landed_at", inject.alias("inject"), log.alias("log"))


# -- shipments -------------------------------------------------------------------------------

def synth_shipments(
    spark: SparkSession,
    sites: DataFrame,
    n_shipments: int,
    seed: int = 42,
    anomaly_rate: float = 0.08,
    threshold_minutes: float = 30.0,
    defect_rate: float = 0.005,
    as_of: dt.date = dt.date(2026, 6, 30),
    lookback_days: int = 180,
) -> DataFrame:
    """Shipments to the given sites with logger series and labels."""
    facts = spark.range(n_shipments).withColumnRenamed("id", "n")
    key = F.col("n")

    def u(field: str) -> Column:
        return uniform(seed, key, field)

    facts = facts.withColumn("_u_site", u("site"))
    picked = _pick(site_dimension(sites), facts, F.col("_u_site"), ["site_id"])
    end = F.unix_micros(utc_midnight(F.lit(as_of)))
    ship_us = (
        end
        - (u("days") * lookback_days * 86_400e6).cast("long")
        - (u("hours") * 23 * 3_600e6).cast("long")
    )
    ship = F.timestamp_micros(ship_us)
    expected = F.timestamp_micros(ship_us + (uniform_between(24, 96, u("transit")) * 3_600e6).cast("long"))
    delay_h = F.greatest(normal(seed, key, "delay", 2.0, 6.0), F.lit(0.0))
    actual = F.timestamp_micros(F.unix_micros(expected) + (delay_h * 3_600e6).cast("long"))
    profile = weighted_choice(u("profile"), [(i, w) for i, (_, w) in enumerate(PROFILES)])
    lo = F.element_at(F.array(*[F.lit(p[0]) for p, _ in PROFILES]), profile + 1)
    hi = F.element_at(F.array(*[F.lit(p[1]) for p, _ in PROFILES]), profile + 1)
    inject = u("inject") < anomaly_rate
    defect = u("defect") < defect_rate
    staged = picked.select(
        F.format_string("SHP-%010d", key + 1).alias("shipment_id"),
        "trial_id",
        F.element_at(F.array(*[F.lit(d) for d in DEPOTS]), (F.floor(u("depot") * len(DEPOTS)) + 1).cast("int")).alias(
            "origin_site"
        ),
        F.col("site_id").alias("destination_site"),
        F.element_at(
            F.array(*[F.lit(c) for c in APPROVED_CARRIERS]),
            (F.floor(u("carrier") * len(APPROVED_CARRIERS)) + 1).cast("int"),
        ).alias("carrier"),
        ship.alias("ship_timestamp"),
        expected.alias("expected_arrival"),
        actual.alias("actual_arrival"),
        lo.alias("_lo"),
        hi.alias("_hi"),
        inject.alias("cold_chain_breach"),
        defect.alias("data_defect"),
        key.alias("_n"),
    )
    log = temperature_log(
        seed, F.col("_n"), F.col("ship_timestamp"), F.col("actual_arrival"), F.col("_lo"), F.col("_hi"),
        F.col("cold_chain_breach"), threshold_minutes,
    )
    return staged.select(
        "shipment_id",
        "trial_id",
        "origin_site",
        "destination_site",
        "carrier",
        "ship_timestamp",
        "expected_arrival",
        "actual_arrival",
        with_defect_reading(seed, F.col("_n"), log, F.col("data_defect")).alias("temperature_log"),
        F.array("_lo", "_hi").alias("required_temp_range"),
        "cold_chain_breach",
        "data_defect",
    )


# -- dosing events ---------------------------------------------------------------------------

def synth_dosing_events(
    spark: SparkSession,
    sites: DataFrame,
    n_events: int,
    seed: int = 42,
    deviation_rate: float = 0.12,
    window_days: int = 3,
    defect_rate: float = 0.005,
    as_of: dt.date = dt.date(2026, 6, 30),
    lookback_days: int = 365,
) -> DataFrame:
    """Doses for patients of the given sites, with deviations, a noisy flag and labels."""
    facts = spark.range(n_events).withColumnRenamed("id", "n")
    key = F.col("n")

    def u(field: str) -> Column:
        return uniform(seed, key, field)

    facts = facts.withColumn("_u_site", u("site"))
    picked = _pick(site_dimension(sites), facts, F.col("_u_site"), ["site_id"])
    deviation = u("deviation") < deviation_rate
    defect = u("defect") < defect_rate
    sign = F.when(u("sign") < 0.5, F.lit(-1.0)).otherwise(F.lit(1.0))
    limit = window_days - 0.1
    offset_days = F.when(deviation, sign * (F.lit(float(window_days)) + uniform_between(1, 14, u("offset")))).otherwise(
        F.least(F.greatest(normal(seed, key, "jitter", 0.0, 0.5), F.lit(-limit)), F.lit(limit))
    )
    end = F.unix_micros(utc_midnight(F.lit(as_of)))
    scheduled_us = end - (u("scheduled") * lookback_days * 86_400e6).cast("long")
    actual_us = scheduled_us + (offset_days * 86_400e6).cast("long")
    flag = F.when(deviation, u("flag") < 0.8).otherwise(u("flag") < 0.02)
    patient = F.format_string("PT-%s-%04d", F.col("site_id"), (F.floor(u("patient") * 25) + 1).cast("int"))
    return picked.select(
        F.format_string("EVT-%07d", key + 1).alias("event_id"),
        F.when(defect, F.lit(None).cast("string")).otherwise(patient).alias("patient_id"),
        "trial_id",
        utc_date(F.timestamp_micros(scheduled_us)).alias("scheduled_date"),
        utc_date(F.timestamp_micros(actual_us)).alias("actual_date"),
        flag.alias("protocol_deviation_flag"),
        deviation.alias("deviation"),
        defect.alias("data_defect"),
    )
