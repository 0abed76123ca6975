"""Row fingerprints for removing exact repeats without shuffling wide rows.

Removing exact repeats of rows that carry temperature logs would shuffle every log. Instead
each row gets a 160-bit fingerprint (two 64-bit xxHash values over the columns in opposite
orders and a 32-bit Murmur3 value), computed map-side; results are computed per row first
and only the narrow result rows are shuffled to drop repeats. Two different rows share a
fingerprint with probability about n^2 / 2^161, below 1e-25 for 10^11 rows. Because the
results are functions of the row, dropping repeats is a ``distinct`` over (fingerprint,
results), which needs no aggregation buffers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialguard.plans.warehouse import checkpoint_root

FINGERPRINT = "_row_fp"


def _with_null_marks(df: DataFrame, column: str) -> list[Column]:
    """The column and where it is null, as hashes skip nulls and the bounds of arrays."""
    value, kind = F.col(column), df.schema[column].dataType
    marks = [value, value.isNull()]
    if isinstance(kind, T.ArrayType):
        fields = kind.elementType.fieldNames() if isinstance(kind.elementType, T.StructType) else []
        marks += [F.size(value), F.transform(value, lambda x: F.array(x.isNull(), *(x[f].isNull() for f in fields)))]
    return marks


def row_fingerprint(df: DataFrame, columns: list[str]) -> Column:
    """160 bits that tell different contents of the columns apart, nulls included."""
    cols = [mark for c in columns for mark in _with_null_marks(df, c)]
    return F.struct(
        F.xxhash64(*cols).alias("a"),
        F.xxhash64(*reversed(cols)).alias("b"),
        F.hash(*cols).alias("c"),
    )


def with_fingerprint(df: DataFrame) -> DataFrame:
    """``df`` plus a fingerprint of all its columns."""
    return df.withColumn(FINGERPRINT, row_fingerprint(df, df.columns))


def drop_repeats(df: DataFrame) -> DataFrame:
    """Keep one row per fingerprint and drop the fingerprint column.

    ``df`` must hold the fingerprint and columns computed from the fingerprinted row only;
    then rows sharing a fingerprint are equal, and a key-only ``distinct`` (a hash
    aggregate without buffers, combined map-side) keeps one of each.
    """
    return df.distinct().drop(FINGERPRINT)


def ordered_position(df: DataFrame, order: list[str], name: str, partitions: int | None = None) -> DataFrame:
    """``df`` plus ``name``: each row's 0-based position in the total order of ``order``.

    Rows are range-partitioned on the whole ordering, so a leading key holding a large share
    of the rows is split over several tasks instead of being sorted in one, then sorted
    within partitions. A row's position is its place in its partition plus the rows of all
    earlier partitions; those offsets come from per-partition counts, one row per partition,
    so what is broadcast is bounded by the partition count. ``order`` must make rows unique
    for positions to be repeatable when a task is rerun.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    # Offsets and positions must see the same partitions, and every plan of its own draws
    # its own range bounds; so the sorted rows are kept and read by both.
    checkpoint_root(df.sparkSession)
    ranged = ranged.checkpoint()
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    )
    # monotonically_increasing_id is (partition << 33) + place within the partition.
    place = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return ranged.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_offset") + place).alias(name)
    )
