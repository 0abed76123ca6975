"""The quality gate: audit batches with a suite, attach failures to ids, split valid rows from
invalid ones.

A failure attaches to the record's id, so every row sharing a failing id in a batch is
invalid, and a row without an id is invalid with the single reason ``<id> is null``.

Plan shape, chosen for very large batches:

* each row's row-level checks become one bit mask (map side, no shuffle);
* a per-``(batch, id)`` aggregate of narrow rows (id, mask) finds repeated and failing ids;
  partial aggregation combines hot ids and the null id on the map side, so one id holding a
  third of a batch costs one row per map task, not one task holding it all;
* only the failing ids (normally a small set) are joined back to the wide rows; Adaptive
  Query Execution broadcasts them when the measured size allows and falls back to a
  skew-aware sort-merge join otherwise;
* rows with a null id never enter the join, so they cannot pile up in one join partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialguard.operators.checks import Suite

MASK = "_check_mask"
REASONS = "_reasons"
# The failing id's mask as carried through a join; reasons are spelled out after the join so
# that only 8 bytes per failing id travel with the keys.
KEY_MASK = "_key_mask"


def _bit(i: int) -> int:
    return 1 << i


def row_mask(suite: Suite) -> Column:
    """Bit i set when the row fails row-level check i (the uniqueness bit is set per key)."""
    mask = F.lit(0).cast("long")
    for i, check in enumerate(suite.checks):
        if not check.is_unique:
            mask = mask.bitwiseOR(F.when(check.fails, F.lit(_bit(i))).otherwise(F.lit(0)).cast("long"))
    return mask


def unique_bits(suite: Suite) -> int:
    bits = 0
    for i, check in enumerate(suite.checks):
        if check.is_unique:
            bits |= _bit(i)
    return bits


def reason_text(mask: Column, suite: Suite) -> Column:
    """Check labels of ``mask`` joined by "; ", null when ``mask`` is null."""
    return F.when(mask.isNotNull(), F.array_join(reasons_of(mask, suite), "; "))


def reasons_of(mask: Column, suite: Suite) -> Column:
    """Labels of the checks set in ``mask``, each once, in suite order."""
    return F.array_compact(
        F.array(
            *[
                F.when(mask.bitwiseAND(F.lit(_bit(i))) != 0, F.lit(c.label))
                for i, c in enumerate(suite.checks)
            ]
        )
    )


def with_row_mask(df: DataFrame, suite: Suite) -> DataFrame:
    return df.withColumn(MASK, row_mask(suite))


def key_audit(flagged: DataFrame, suite: Suite, batch_column: str = "batch_id") -> DataFrame:
    """Per ``(batch, id)``: rows and the full failure mask (row checks OR'ed, plus the
    uniqueness bit for a non-null id on two or more rows). Null ids form one group per batch
    and never get the uniqueness bit."""
    ident = F.col(suite.id_column)
    per_key = flagged.groupBy(batch_column, suite.id_column).agg(
        F.count(F.lit(1)).alias("rows"), F.bit_or(MASK).alias("row_mask")
    )
    dup = F.when(ident.isNotNull() & (F.col("rows") > 1), F.lit(unique_bits(suite))).otherwise(
        F.lit(0)
    )
    return per_key.select(
        batch_column,
        suite.id_column,
        "rows",
        F.col("row_mask").bitwiseOR(dup.cast("long")).alias(MASK),
    )


def failing_ids(flagged: DataFrame, suite: Suite, batch_column: str = "batch_id") -> DataFrame:
    """(batch, id, rows, mask, reasons) for every non-null id failing some check."""
    keys = key_audit(flagged, suite, batch_column)
    return keys.where(F.col(suite.id_column).isNotNull() & (F.col(MASK) != 0)).withColumn(
        REASONS, reasons_of(F.col(MASK), suite)
    )


def annotate(
    df: DataFrame,
    suite: Suite,
    batch_column: str = "batch_id",
    failing: DataFrame | None = None,
) -> DataFrame:
    """``df`` plus ``is_valid`` and ``failure_reason``, one row per input row.

    ``failing`` may be given when the failing ids were already computed (for example read
    back from a written audit table); otherwise they are derived from ``df``.
    """
    ident = F.col(suite.id_column)
    if failing is None:
        failing = failing_ids(with_row_mask(df, suite), suite, batch_column)
    keyed = df.where(ident.isNotNull()).join(
        failing.select(batch_column, suite.id_column, F.col(MASK).alias(KEY_MASK)),
        [batch_column, suite.id_column],
        "left",
    )
    keyed = keyed.select(
        *df.columns,
        F.col(KEY_MASK).isNull().alias("is_valid"),
        reason_text(F.col(KEY_MASK), suite).alias("failure_reason"),
    )
    null_ids = df.where(ident.isNull()).select(
        *df.columns,
        F.lit(False).alias("is_valid"),
        F.lit(suite.null_id_reason).alias("failure_reason"),
    )
    return keyed.unionByName(null_ids)


def batch_summary(
    keys: DataFrame, suite: Suite, batch_column: str = "batch_id"
) -> DataFrame:
    """Audit summary per batch from :func:`key_audit` rows.

    total_rows, checks_failed (checks with a failing row, null-id rows included),
    checks_passed, success, failed_ids (distinct non-null failing ids), null_id_rows and
    invalid_rows (rows of failing ids plus null-id rows).
    """
    ident = F.col(suite.id_column)
    n_checks = len(suite.checks)
    failed_mask = F.bit_or(F.col(MASK))
    summary = keys.groupBy(batch_column).agg(
        F.sum("rows").cast("long").alias("total_rows"),
        failed_mask.alias("_mask"),
        F.count_if(ident.isNotNull() & (F.col(MASK) != 0)).alias("failed_ids"),
        F.coalesce(F.sum(F.when(ident.isNull(), F.col("rows"))), F.lit(0)).cast("long").alias(
            "null_id_rows"
        ),
        F.coalesce(
            F.sum(F.when(ident.isNull() | (F.col(MASK) != 0), F.col("rows"))), F.lit(0)
        ).cast("long").alias("invalid_rows"),
    )
    checks_failed = F.bit_count(F.col("_mask")).cast("int")
    return summary.select(
        batch_column,
        "total_rows",
        (F.lit(n_checks) - checks_failed).alias("checks_passed"),
        checks_failed.alias("checks_failed"),
        (checks_failed == 0).alias("success"),
        "failed_ids",
        "null_id_rows",
        "invalid_rows",
    )
