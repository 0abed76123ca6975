"""Declarative structural checks and the three table suites.

A check is a named row predicate that is true on a *failing* row. Only the not-null check
fails on null; every other predicate is wrapped so that a null input passes, as the checks are
about structure, not completeness. The uniqueness check cannot be judged from one row, so it
carries no predicate and is settled per key by the gate (see :mod:`trialguard.operators.gate`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialguard.config import APPROVED_CARRIERS, PLAUSIBLE_MAX_C, PLAUSIBLE_MIN_C

NOT_NULL = "expect_column_values_to_not_be_null"
UNIQUE = "expect_column_values_to_be_unique"
IN_SET = "expect_column_values_to_be_in_set"
BETWEEN = "expect_column_values_to_be_between"
PAIR_GREATER = "expect_column_pair_values_a_to_be_greater_than_b"


@dataclass(frozen=True)
class Check:
    """One expectation: ``label`` names it in reports, ``fails`` marks failing rows (None for
    the per-key uniqueness check)."""

    label: str
    fails: Column | None

    @property
    def is_unique(self) -> bool:
        return self.fails is None


@dataclass(frozen=True)
class Suite:
    """The checks of one table, in report order, and the column that identifies a record."""

    table: str
    id_column: str
    checks: tuple[Check, ...]

    @property
    def null_id_reason(self) -> str:
        return f"{self.id_column} is null"

    def labels(self) -> list[str]:
        return [c.label for c in self.checks]


def _passes_null(fails: Column) -> Column:
    return F.coalesce(fails, F.lit(False))


def check_not_null(column: str) -> Check:
    return Check(f"{NOT_NULL}({column})", F.col(column).isNull())


def check_unique(column: str) -> Check:
    return Check(f"{UNIQUE}({column})", None)


def check_in_set(column: str, values: Sequence, label_column: str | None = None) -> Check:
    """Fails a non-null value outside ``values`` (exact match: case and spaces count)."""
    expr = F.col(column) if label_column is None else F.col(column)
    return Check(f"{IN_SET}({label_column or column})", _passes_null(~expr.isin(list(values))))


def check_between(column: str, min_value=None, max_value=None) -> Check:
    """Fails a non-null value below ``min_value`` or above ``max_value`` (inclusive bounds)."""
    c = F.col(column)
    fails = F.lit(False)
    if min_value is not None:
        fails = fails | (c < F.lit(min_value))
    if max_value is not None:
        fails = fails | (c > F.lit(max_value))
    return Check(f"{BETWEEN}({column})", _passes_null(fails))


def check_pair_greater(column_a: str, column_b: str) -> Check:
    """Fails when both are present and ``a <= b``."""
    return Check(PAIR_GREATER, _passes_null(F.col(column_a) <= F.col(column_b)))


def implausible_reading(log: Column) -> Column:
    """True when some reading is below -50 C, above 50 C or NaN; false for a null or empty
    log and for null temperatures. Evaluated inside the array, without exploding it."""
    bad = F.exists(
        log,
        lambda r: F.coalesce(
            F.isnan(r["temp_c"])
            | (r["temp_c"] < F.lit(PLAUSIBLE_MIN_C))
            | (r["temp_c"] > F.lit(PLAUSIBLE_MAX_C)),
            F.lit(False),
        ),
    )
    return F.coalesce(bad, F.lit(False))


def check_nested_plausible(log_column: str = "temperature_log") -> Check:
    """The implausible-reading flag must be false."""
    return Check(f"{IN_SET}(has_implausible_reading)", implausible_reading(F.col(log_column)))


# -- table suites -----------------------------------------------------------------------------

SHIPMENT_REQUIRED = (
    "shipment_id",
    "trial_id",
    "origin_site",
    "destination_site",
    "carrier",
    "ship_timestamp",
    "expected_arrival",
    "actual_arrival",
)
SITE_REQUIRED = ("site_id", "trial_id", "country", "enrollment_deadline", "enrollment_start_date")
DOSING_REQUIRED = (
    "event_id",
    "patient_id",
    "trial_id",
    "scheduled_date",
    "actual_date",
    "protocol_deviation_flag",
)


def shipments_suite(carriers: Sequence[str] = APPROVED_CARRIERS) -> Suite:
    """Twelve checks: eight required columns, unique id, approved carrier, plausible log,
    arrival after shipping."""
    return Suite(
        "shipments",
        "shipment_id",
        tuple(check_not_null(c) for c in SHIPMENT_REQUIRED)
        + (
            check_unique("shipment_id"),
            check_in_set("carrier", carriers),
            check_nested_plausible("temperature_log"),
            check_pair_greater("actual_arrival", "ship_timestamp"),
        ),
    )


def sites_suite() -> Suite:
    """Nine checks: five required columns, unique id, non-negative actual, positive target,
    deadline after start."""
    return Suite(
        "sites",
        "site_id",
        tuple(check_not_null(c) for c in SITE_REQUIRED)
        + (
            check_unique("site_id"),
            check_between("enrollment_actual", 0),
            check_between("enrollment_target", 1),
            check_pair_greater("enrollment_deadline", "enrollment_start_date"),
        ),
    )


def dosing_suite() -> Suite:
    """Seven checks: six required columns and a unique id."""
    return Suite(
        "dosing_events",
        "event_id",
        tuple(check_not_null(c) for c in DOSING_REQUIRED) + (check_unique("event_id"),),
    )


def suite_for(table: str) -> Suite:
    return {"shipments": shipments_suite, "sites": sites_suite, "dosing_events": dosing_suite}[
        table
    ]()


# -- whole-table check reports ----------------------------------------------------------------

def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, null_rows) for each column, from one aggregate pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])
    )
    return agg.select(stacked.alias("s")).select("s.column_name", "s.null_rows")


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-null values on two or more rows, with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def values_outside(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct non-null values outside the set, with how many rows carry each."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def suite_report(df: DataFrame, suite: Suite) -> DataFrame:
    """(check_label, failing_rows, success) for each check over the whole table as one batch.

    Row checks are counted in one aggregate pass; the uniqueness check counts the rows of
    ids that occur more than once, from a per-id aggregate.
    """
    row_checks = [c for c in suite.checks if not c.is_unique]
    counts = df.agg(
        *[F.count_if(c.fails).alias(f"c{i}") for i, c in enumerate(row_checks)]
    )
    parts = [
        F.struct(F.lit(c.label).alias("check_label"), F.col(f"c{i}").alias("failing_rows"))
        for i, c in enumerate(row_checks)
    ]
    row_report = counts.select(F.explode(F.array(*parts)).alias("s")).select("s.*")
    reports = [row_report]
    for c in suite.checks:
        if c.is_unique:
            dup_rows = repeated_values(df, suite.id_column).agg(
                F.coalesce(F.sum("occurrences"), F.lit(0)).cast("long").alias("failing_rows")
            )
            reports.append(dup_rows.select(F.lit(c.label).alias("check_label"), "failing_rows"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out.withColumn("success", F.col("failing_rows") == 0)
