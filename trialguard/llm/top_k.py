"""Exact nearest vectors by inner product, with pivots that rule candidates out.

Every vector is extended by one component so that all candidates have equal norm; the largest
inner product is then the smallest distance. For each block of candidates, the distances to a set
of pivots are computed once. By the triangle inequality the largest difference between a query's
and a candidate's distance to any pivot is a lower bound on theirs. A query takes the candidates in
order of this bound and stops once the bound alone rules out the rest.

Queries and candidates are dealt into blocks of bounded size by a hash of their ids, and each pair
of blocks is one row of work, so any cluster size can share it. Of each pair only the k best
return.

Vectors that are null, empty, or hold null or non-finite components take no part, nor do rows
without an id. Rows that repeat an id count once (the smallest vector). A vector shorter than
others counts as having zeros there. Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block, about.
QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 4096
PIVOTS = 32
#: Candidates that a query evaluates between two looks at the bound.
STEP = 128


def scaled_integers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * component), each as a double that holds an integer."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def _usable(vector: Column) -> Column:
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~wrong


def choose_pivots(points: np.ndarray, count: int) -> np.ndarray:
    """Points far from each other, the first the farthest from the mean."""
    far = ((points - points.mean(axis=0)) ** 2).sum(axis=1)
    chosen = [int(far.argmax())]
    far = np.full(len(points), np.inf)
    while len(chosen) < min(count, len(points)):
        far = np.minimum(far, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(far.argmax()))
    return points[chosen]


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int, pivots: int = PIVOTS) -> list[tuple[int, int, float]]:
    """(query id, id, inner product) of each query's k best among the points, its own id left out."""
    order = np.argsort(ids, kind="stable")  # with ties the smaller id comes first
    points, ids = points[order], ids[order]
    squares = (points**2).sum(axis=1)
    norm = squares.max()
    lifted = np.column_stack([points, np.sqrt(norm - squares)])
    anchors = choose_pivots(lifted, pivots)
    between = lambda a, b: np.sqrt(np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0))
    table = between(lifted, anchors)
    from_query = between(np.column_stack([queries, np.zeros(len(queries))]), anchors)
    found = []
    for query, own, near in zip(queries, query_ids, from_query):
        bound = np.abs(table - near).max(axis=1)
        by_bound = np.argsort(bound, kind="stable")
        # the largest inner product that a bound allows, with room for rounding
        allowed = (query @ query + norm - bound[by_bound] ** 2) / 2 + 1e-6 * (norm + query @ query + 1)
        at, scores = np.empty(0, np.int64), np.empty(0)
        for i in range(0, len(by_bound), STEP):
            if len(scores) == k and allowed[i] < scores[-1]:
                break
            some = by_bound[i : i + STEP]
            some = some[ids[some] != own]
            at, scores = np.concatenate([at, some]), np.concatenate([scores, points[some] @ query])
            top = np.lexsort((at, -scores))[:k]
            at, scores = at[top], scores[top]
        found += [(own, i, s) for i, s in zip(ids[at], scores)]
    return found


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """The k largest inner products of each query row with all other rows.

    Returns query_id, rank (from 1), the id column and `score` (double).
    """
    usable = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("v"), is_query.alias("q")).where(F.col("id").isNotNull() & _usable(F.col("v")))
    points = usable.groupBy("id").agg(F.min("v").alias("v"), F.max("q").alias("q"))
    n, n_queries, width = points.agg(F.count("*"), F.count_if("q"), F.coalesce(F.max(F.size("v")), F.lit(1))).first()
    blocks = lambda count, size: F.pmod(F.xxhash64("id"), F.lit(count // size + 1)).cast("int")

    def in_blocks(rows: DataFrame, block: Column, name: str) -> DataFrame:
        listed = rows.groupBy(block.alias(f"{name}_block")).agg(F.collect_list(F.struct("id", "v")).alias("r"))
        flat = F.flatten(F.transform("r", lambda r: F.concat(r["v"], F.array_repeat(F.lit(0.0), F.lit(width) - F.size(r["v"])))))
        return listed.select(f"{name}_block", F.col("r.id").alias(f"{name}_ids"), flat.alias(f"{name}_values"))

    candidates = in_blocks(points, blocks(n, CANDIDATE_BLOCK), "point")
    queries = in_blocks(points.where("q"), blocks(n_queries, QUERY_BLOCK), "query")
    every = F.explode(F.sequence(F.lit(0), F.lit(n_queries // QUERY_BLOCK)))
    work = candidates.withColumn("query_block", every).join(queries, "query_block").select("query_ids", "query_values", "point_ids", "point_values")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                query_ids, queries, ids, points = (batch.column(c)[row].values.to_numpy(zero_copy_only=False) for c in range(4))
                found = best_in_block(queries.reshape(-1, width), query_ids, points.reshape(-1, width), ids, k)
                if found:
                    columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.float64()))]
                    yield pa.RecordBatch.from_arrays(columns, ["query_id", id_column, "score"])

    best = work.repartition(F.xxhash64("point_ids", "query_ids")).mapInArrow(run, f"query_id long, `{id_column}` long, score double")
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id_column)))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", id_column, "score")


def nearest_vectors(embeddings: DataFrame) -> DataFrame:
    """The five nearest of every fiftieth vector, by inner product of whole numbers."""
    usable = embeddings.where(_usable(F.col("embedding"))).select("vec_id", scaled_integers(F.col("embedding")).alias("vector"))
    found = top_k(usable, F.col("vec_id") % 50 == 0)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))
