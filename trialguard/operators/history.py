"""Operators over the landing history of a table: repeats across batches, versions of a
record and the current state per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialguard.functions.rows import row_fingerprint
from trialguard.functions.time import utc_date


def batch_order(df: DataFrame, batch_column: str = "batch_id") -> DataFrame:
    """(batch, batch_start): batches ordered by their smallest landed_at, then batch id."""
    return df.groupBy(batch_column).agg(F.min("landed_at").alias("batch_start"))


def cross_batch_repeats(df: DataFrame, id_column: str, batch_column: str = "batch_id") -> DataFrame:
    """(batch_id, id, first_batch_id, rows_in_batch) for ids already seen in an earlier batch.

    Only per-(batch, id) counts are shuffled; the first batch of each id is a min over
    ``(batch_start, batch_id)`` pairs, so an id landing in many batches stays one small
    aggregate row per batch.
    """
    order = batch_order(df, batch_column)
    keyed = (
        df.where(F.col(id_column).isNotNull())
        .groupBy(batch_column, id_column)
        .agg(F.count(F.lit(1)).alias("rows_in_batch"))
        .join(order, batch_column)
        .withColumn("_pos", F.struct("batch_start", batch_column))
    )
    first = keyed.groupBy(id_column).agg(F.min("_pos").alias("_first"))
    return (
        keyed.join(first, id_column)
        .where(F.col("_pos") > F.col("_first"))
        .select(
            batch_column,
            id_column,
            F.col(f"_first.{batch_column}").alias(f"first_{batch_column}"),
            "rows_in_batch",
        )
    )


def version_report(df: DataFrame, id_column: str, landing_columns=("batch_id", "landed_at")) -> DataFrame:
    """Per id landed on two or more rows: rows, versions (distinct contents, every column but
    the landing ones), batches and the landed_at extremes."""
    content = [c for c in df.columns if c not in landing_columns]
    return (
        df.where(F.col(id_column).isNotNull())
        .withColumn("_content", row_fingerprint(df, content))
        .groupBy(id_column)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("_content").alias("versions"),
            F.countDistinct("batch_id").alias("batches"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
        .where(F.col("rows") > 1)
    )


def latest_per_key(df: DataFrame, id_column: str) -> DataFrame:
    """One row per non-null id: the row with the largest landed_at, then largest batch_id.

    ``max_by`` keeps one candidate row per id in the aggregation buffer and combines partial
    results map-side, so a hot id never gathers all its rows in one task.
    """
    cols = df.columns
    latest = (
        df.where(F.col(id_column).isNotNull())
        .groupBy(id_column)
        .agg(F.max_by(F.struct(*cols), F.struct("landed_at", "batch_id")).alias("_row"))
    )
    return latest.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def enrollment_history(snapshots: DataFrame) -> DataFrame:
    """How each site's enrollment count moved from one extract of the site master to the next.

    `snapshots` holds at most one row per site and extract; rows without a count are skipped, so the next
    count is compared with the last known one. Added counts are negative after a correction downwards and
    sum to a site's last count minus its first. The pace is null for extracts of the same day.
    """
    per_site = Window.partitionBy("site_id").orderBy("landed_at", "batch_id")
    before = lambda name: F.lag(name).over(per_site)
    counted = snapshots.where("site_id is not null and enrollment_actual is not null").select(
        "site_id", "batch_id", "landed_at", "enrollment_actual",
        (F.col("enrollment_actual").cast("long") - before("enrollment_actual")).alias("added"),
        F.date_diff(utc_date(F.col("landed_at")), utc_date(before("landed_at"))).alias("days"),
    )
    paced = counted.withColumn("pace_per_day", F.when(F.col("days") != 0, F.col("added") / F.col("days")))
    return paced.withColumn("pace_change", F.col("pace_per_day") - before("pace_per_day"))
