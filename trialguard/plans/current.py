"""Current-state table: one row per shipment id, merged batch by batch from published rows.

The table is partitioned by a hash bucket of the id. Merging a batch rereads only the
buckets the batch touches, keeps the newest row per id (largest landed_at, then batch id)
and replaces those buckets. Because "newest" is a total order on rows, merging batches one
at a time in any order, or all at once, gives the same table, and a rerun changes nothing.
The merged buckets are checkpointed before they are written back, so the write never reads
the files it replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialguard.operators.history import latest_per_key
from trialguard.plans.warehouse import Warehouse

BUCKET = "_bucket"
BUCKETS = 256


def _bucket(id_column: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(id_column)), F.lit(buckets)).cast("int")


def merge(
    wh: Warehouse, table: str, rows: DataFrame, id_column: str, buckets: int = BUCKETS
) -> None:
    """Upsert ``rows`` into the current-state ``table`` keyed by ``id_column``."""
    cols = rows.columns
    incoming = rows.where(F.col(id_column).isNotNull()).withColumn(BUCKET, _bucket(id_column, buckets))
    if wh.exists(table):
        touched = incoming.select(BUCKET).distinct()
        current = wh.read(table).join(touched, BUCKET, "left_semi").select(*cols, BUCKET)
        candidates = current.unionByName(incoming)
    else:
        candidates = incoming
    merged = latest_per_key(candidates.drop(BUCKET), id_column).withColumn(
        BUCKET, _bucket(id_column, buckets)
    )
    merged = merged.checkpoint(eager=True)
    wh.write_batches(merged, table, partition_column=BUCKET)


def read(wh: Warehouse, table: str) -> DataFrame:
    return wh.read(table).drop(BUCKET)
