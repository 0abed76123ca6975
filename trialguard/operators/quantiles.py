"""Exact nearest-rank quantiles per group without gathering a group in one task.

The nearest-rank q-quantile of n values is the k-th smallest, k = ceil(q * n). Sorting a
whole group in one task (a window per group, or ``percentile`` with its per-group value map)
breaks down when one group holds billions of values. Instead the k-th value is found by
narrowing its bit prefix: values are 64-bit integers (for example microseconds), and at each
level a histogram of ``value >> shift`` is aggregated - with map-side combining - over only
the rows inside the bucket chosen at the level before. The cumulative count over a level's
buckets locates the bucket holding rank k; the last level uses shift 0, where a bucket is a
value. Three levels (shifts 40, 20, 0) touch the data three times and never move more than
one histogram row per bucket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHIFTS = (40, 20, 0)


def nearest_rank_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    shifts: Sequence[int] = SHIFTS,
) -> DataFrame:
    """Long form (group..., quantile, value): the exact nearest-rank quantiles of the
    non-null integer ``value_col`` per group."""
    g = list(group_cols)
    v = F.col("_v")
    base = df.select(*g, F.col(value_col).cast("long").alias("_v")).where(v.isNotNull())
    counts = base.groupBy(*g).agg(F.count(F.lit(1)).alias("_n"))
    wanted = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("quantile"), F.lit(float(q)).alias("q"))
                for name, q in quantiles.items()
            ]
        )
    )
    targets = counts.select(*g, "_n", wanted.alias("t")).select(
        *g,
        F.col("t.quantile").alias("quantile"),
        F.greatest(F.ceil(F.col("t.q") * F.col("_n")), F.lit(1)).cast("long").alias("_k"),
        F.lit(0).cast("long").alias("_prefix"),
    )
    previous = None
    for shift in shifts:
        parent = F.lit(0).cast("long") if previous is None else F.shiftright(v, previous)
        rows = base.withColumn("_p", parent).withColumn("_b", F.shiftright(v, shift))
        if previous is not None:
            chosen = targets.select(*g, F.col("_prefix").alias("_p")).distinct()
            rows = rows.join(chosen, [*g, "_p"], "left_semi")
        hist = rows.groupBy(*g, "_p", "_b").agg(F.count(F.lit(1)).alias("_c"))
        order = Window.partitionBy(*g, "_p").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
        cum = hist.withColumn("_cum", F.sum("_c").over(order))
        joined = targets.join(
            cum.withColumnRenamed("_p", "_prefix"), [*g, "_prefix"], "inner"
        ).where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k")))
        targets = joined.select(
            *g,
            "quantile",
            (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_k"),
            F.col("_b").alias("_prefix"),
        )
        previous = shift
    return targets.select(*g, "quantile", F.col("_prefix").alias("value"))
