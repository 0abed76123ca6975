"""Enrollment-risk rule: project each site's enrollment linearly to its deadline and classify
it as complete, on track, at risk or missed.

The projection keeps the order of floating-point operations (pace first, then
``actual + pace * remaining``) and classifies before rounding, so that reports agree to the
last digit with a row-by-row evaluation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialguard.functions.rounding import round_half_even
from trialguard.functions.rows import FINGERPRINT, with_fingerprint

VERDICT_COLUMNS = ["status", "pace_per_day", "projected_final", "days_remaining", "risk_score"]


def _inputs_present(*cols: Column) -> Column:
    present = F.lit(True)
    for c in cols:
        present = present & c.isNotNull()
    return present


def projection(actual: Column, start: Column, deadline: Column, as_of: dt.date) -> dict[str, Column]:
    """Unrounded pace, days remaining and projected final count."""
    day = F.lit(as_of)
    elapsed = F.datediff(day, start)
    left = F.datediff(deadline, day)
    pace = F.when(elapsed > 0, actual.cast("double") / elapsed.cast("double")).otherwise(F.lit(0.0))
    remaining = F.greatest(left, F.lit(0))
    projected = actual.cast("double") + pace * remaining.cast("double")
    return {"pace": pace, "remaining": remaining, "projected": projected, "left": left}


def projection_struct(
    target: Column, actual: Column, start: Column, deadline: Column, as_of: dt.date
) -> Column:
    p = projection(actual, start, deadline, as_of)
    out = F.struct(
        round_half_even(p["pace"], 4).alias("pace_per_day"),
        p["remaining"].alias("days_remaining"),
        round_half_even(p["projected"], 2).alias("projected_final"),
    )
    return F.when(_inputs_present(target, actual, start, deadline), out)


def risk_verdict(
    target: Column, actual: Column, start: Column, deadline: Column, as_of: dt.date
) -> Column:
    """Verdict struct (status, pace_per_day, projected_final, days_remaining, risk_score);
    null for null inputs or a zero target."""
    p = projection(actual, start, deadline, as_of)
    complete = actual >= target
    missed = p["left"] <= 0
    status = (
        F.when(complete, F.lit("COMPLETE"))
        .when(missed, F.lit("MISSED"))
        .when(p["projected"] < target.cast("double"), F.lit("AT_RISK"))
        .otherwise(F.lit("ON_TRACK"))
    )
    shortfall = (target.cast("double") - p["projected"]) / target.cast("double")
    score = F.when(
        status.isin("AT_RISK", "MISSED"), F.least(F.greatest(shortfall, F.lit(0.0)), F.lit(1.0))
    ).otherwise(F.lit(0.0))
    verdict = F.struct(
        status.alias("status"),
        F.when(complete, F.lit(0.0)).otherwise(round_half_even(p["pace"], 4)).alias("pace_per_day"),
        F.when(complete, actual.cast("double"))
        .otherwise(round_half_even(p["projected"], 2))
        .alias("projected_final"),
        F.when(complete, F.lit(0)).otherwise(p["remaining"]).alias("days_remaining"),
        F.when(complete, F.lit(0.0)).otherwise(round_half_even(score, 4)).alias("risk_score"),
    )
    # Only an incomplete site divides by its target, so only there is a zero target unusable.
    usable = _inputs_present(target, actual, start, deadline) & (complete | (target != 0))
    return F.when(usable, verdict)


def apply_enrollment(df: DataFrame, as_of: dt.date) -> DataFrame:
    """``df`` plus the five verdict columns of the enrollment rule."""
    v = risk_verdict(
        F.col("enrollment_target"),
        F.col("enrollment_actual"),
        F.col("enrollment_start_date"),
        F.col("enrollment_deadline"),
        as_of,
    )
    return df.withColumn("_v", v).select(
        *df.columns, *[F.col("_v")[c].alias(c) for c in VERDICT_COLUMNS]
    )


def enrollment_risk(sites: DataFrame, as_of: dt.date) -> DataFrame:
    """One verdict row per distinct site row: site_id, landed_at and the verdict."""
    judged = apply_enrollment(with_fingerprint(sites), as_of)
    return (
        judged.select(FINGERPRINT, "site_id", "landed_at", *VERDICT_COLUMNS)
        .distinct()
        .drop(FINGERPRINT)
    )


def enrollment_projection(sites: DataFrame, as_of: dt.date) -> DataFrame:
    """Linear projection per distinct site row, without the completion shortcut."""
    rows = with_fingerprint(sites)
    p = projection_struct(
        F.col("enrollment_target"),
        F.col("enrollment_actual"),
        F.col("enrollment_start_date"),
        F.col("enrollment_deadline"),
        as_of,
    )
    return (
        rows.select(FINGERPRINT, "site_id", "landed_at", p.alias("p"))
        .select(
            FINGERPRINT,
            "site_id",
            "landed_at",
            F.col("p.pace_per_day").alias("pace_per_day"),
            F.col("p.days_remaining").alias("days_remaining"),
            F.col("p.projected_final").alias("projected_final"),
        )
        .distinct()
        .drop(FINGERPRINT)
    )
