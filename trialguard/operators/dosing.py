"""Dosing-window rule: a dose deviates when it was given more than ``w`` days from its
scheduled date, or when the site itself flagged it.

The rule is a handful of native expressions per row (``datediff``, ``abs``, three-valued OR),
so applying it to a table is a single projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialguard.functions.rows import FINGERPRINT, with_fingerprint

VERDICT_COLUMNS = ["is_deviation", "delta_days", "severity", "source"]


def delta_days(scheduled: Column, actual: Column) -> Column:
    """Signed calendar days from scheduled to actual, as a double."""
    return F.datediff(actual, scheduled).cast("double")


def _window(window_days: int | Column) -> Column:
    if isinstance(window_days, Column):
        return window_days.cast("double")
    return F.lit(float(window_days))


def date_severity(abs_delta: Column, window_days: int | Column) -> Column:
    """Grade an offset by multiples of the window: none inside it, then medium, high at twice
    the window and critical at three times; null for a null offset."""
    w = _window(window_days)
    return (
        F.when(abs_delta.isNull(), F.lit(None).cast("string"))
        .when(abs_delta <= w, F.lit("none"))
        .when(abs_delta >= w * 3, F.lit("critical"))
        .when(abs_delta >= w * 2, F.lit("high"))
        .otherwise(F.lit("medium"))
    )


def deviation_verdict(
    scheduled: Column, actual: Column, flag: Column, window_days: int | Column = 3
) -> Column:
    """Verdict struct (is_deviation, delta_days, severity, source); null when a date is null.

    ``is_deviation`` is the date signal OR the flag with SQL's three-valued logic, so a null
    flag inside the window gives null, and outside it gives true.
    """
    delta = delta_days(scheduled, actual)
    date_signal = F.abs(delta) > _window(window_days)
    flag_true = F.coalesce(flag, F.lit(False))
    is_deviation = date_signal | flag
    source = (
        F.when(date_signal & flag_true, F.lit("both"))
        .when(date_signal, F.lit("date_window"))
        .when(flag_true, F.lit("flag"))
        .otherwise(F.lit("none"))
    )
    severity = (
        F.when(date_signal, date_severity(F.abs(delta), window_days))
        .when(flag_true, F.lit("medium"))
        .otherwise(F.lit("none"))
    )
    verdict = F.struct(
        is_deviation.alias("is_deviation"),
        delta.alias("delta_days"),
        severity.alias("severity"),
        source.alias("source"),
    )
    return F.when(scheduled.isNotNull() & actual.isNotNull(), verdict)


def apply_dosing(df: DataFrame, window_days: int = 3) -> DataFrame:
    """``df`` plus the four verdict columns of the dosing rule."""
    v = deviation_verdict(
        F.col("scheduled_date"), F.col("actual_date"), F.col("protocol_deviation_flag"), window_days
    )
    return df.withColumn("_v", v).select(
        *df.columns, *[F.col("_v")[c].alias(c) for c in VERDICT_COLUMNS]
    )


def dosing_deviation(events: DataFrame, window_days: int = 3) -> DataFrame:
    """One verdict row per distinct dosing row: event_id, landed_at and the verdict."""
    judged = apply_dosing(with_fingerprint(events), window_days)
    return (
        judged.select(FINGERPRINT, "event_id", "landed_at", *VERDICT_COLUMNS)
        .distinct()
        .drop(FINGERPRINT)
    )


def dosing_severity(events: DataFrame, window_days: int = 3) -> DataFrame:
    """Offset grade per distinct dosing row, ignoring the site flag."""
    rows = with_fingerprint(events)
    abs_delta = F.abs(delta_days(F.col("scheduled_date"), F.col("actual_date")))
    return (
        rows.select(
            FINGERPRINT,
            "event_id",
            "landed_at",
            abs_delta.alias("abs_delta_days"),
            date_severity(abs_delta, window_days).alias("date_severity"),
        )
        .distinct()
        .drop(FINGERPRINT)
    )
