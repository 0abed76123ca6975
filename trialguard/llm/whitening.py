"""Whitening embeddings: projecting them on principal components, each scaled to variance 1.

Sums and products of the components are gathered over all different vectors in Spark, around a centre
near their mean. The entries are whole numbers, so the sums are exact as long as they stay below 2^53,
in whatever order they are added, and the covariance doesn't suffer from cancellation. Only one square
matrix, of the vectors' width, reaches the driver.

Its eigenvectors are first found in single precision. Steps of Ogita and Aishima's method then correct
them by matrix products in double precision; each about doubles the number of right digits. Where
eigenvalues lie too close together for such a step, a small eigenproblem within their common subspace,
shifted by their mean, tells them apart.

Vectors that are null or empty, or hold null or non-finite entries, take no part and get no rows. Rows
that repeat an id or a vector all get theirs, but each different vector counts once in the covariance.
A vector shorter than others counts as having zeros there. A component without variance has a null
result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors worked on at a time.
ROWS = 8192


def refine(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One step of Ogita and Aishima's method for a symmetric matrix.

    Returns better eigenvectors (columns), the eigenvalues of those given, and which neighbours among
    them, in this order, lie too close together to be told apart by the step.
    """
    lacking = np.eye(len(matrix)) - vectors.T @ vectors
    product = vectors.T @ matrix @ vectors
    values = np.diag(product) / (1 - np.diag(lacking))
    least = 2 * (np.linalg.norm(product - np.diag(values), 2) + np.linalg.norm(matrix, 2) * np.linalg.norm(lacking, 2))
    gaps = values - values[:, None]
    near = np.abs(gaps) <= least
    change = np.where(near, lacking / 2, (product + values * lacking) / np.where(near, 1, gaps))
    return vectors + vectors @ change, values, np.abs(np.diff(values)) <= least


def split_cluster(matrix: np.ndarray, vectors: np.ndarray, centre: float) -> np.ndarray:
    """The eigenvectors within the space of nearly equal eigenvalues, once their mean is taken away."""
    basis = np.linalg.qr(vectors)[0]
    inner = basis.T @ (matrix @ basis - centre * basis)
    return basis @ np.linalg.eigh((inner + inner.T) / 2)[1][:, ::-1]


def eigenvectors(matrix: np.ndarray, most_steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues from the largest down, unit eigenvectors as columns) of a symmetric matrix.

    Each vector's largest entry is positive.
    """
    scale = np.abs(matrix).max(initial=0)
    if not scale > 0:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    matrix = matrix / scale
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1][:, ::-1].astype(np.float64)
    error = np.inf
    for _ in range(most_steps):
        better, values, near = refine(matrix, vectors)
        bounds = [0, *(np.flatnonzero(~near) + 1), len(matrix)]
        for a, b in zip(bounds, bounds[1:]):
            if b - a > 1:
                better[:, a:b] = split_cluster(matrix, better[:, a:b], values[a:b].mean())
        left = np.abs(matrix @ better - better * np.einsum("ij,ij->j", better, matrix @ better)).max()
        left = max(left, np.abs(better.T @ better - np.eye(len(matrix))).max())
        if left >= error:  # rounding is all that is left
            break
        vectors, error = better, left
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors) / np.einsum("ij,ij->j", vectors, vectors)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order] / np.linalg.norm(vectors[:, order], axis=0)
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(matrix))])
    return values[order] * scale, vectors * signs


@dataclass(frozen=True)
class Whitening:
    """What turns vectors into whitened components, and how good it is."""

    n: int
    sums: list[int]
    projection: np.ndarray  # a column for each component; NaN for one without variance
    explained: np.ndarray
    identity_error: float

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """n * x - sums for each row x of whole numbers, exactly."""
        most = self.n * int(np.abs(rows).max(initial=0)) + max(map(abs, self.sums), default=0)
        if rows.shape[1] * most**2 < 1 << 63:
            return self.n * rows - np.array(self.sums, np.int64)
        return self.n * rows.astype(object) - np.array(self.sums, object)


def _usable(vector: Column) -> Column:
    wrong = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~wrong


def whole_numbers(vectors: DataFrame, vector_column: str, scale: int) -> DataFrame:
    """The usable rows, their vector as floor(scale * entry)."""
    vector = F.col(f"`{vector_column}`")
    return vectors.where(_usable(vector)).withColumn(vector_column, F.transform(vector, lambda c: F.floor(c.cast("double") * scale)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, filled up with zeros."""
    lengths = column.value_lengths().to_numpy()
    entries = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return entries.reshape(-1, width)
    rows = np.zeros((len(lengths), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = entries
    return rows


def fit(numbers: DataFrame, vector_column: str, components: int) -> Whitening | None:
    """Learn the components from all different vectors of whole numbers; None if there are none."""
    vector = F.col(f"`{vector_column}`")
    width = numbers.agg(F.max(F.size(vector))).first()[0]
    if width is None:
        return None
    listed = numbers.select(F.posexplode(vector).alias("at", "entry")).groupBy("at").agg(F.avg("entry").alias("mean"))
    centre = np.zeros(width, np.int64)
    for row in listed.collect():
        centre[row["at"]] = round(row["mean"])

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                rows = _matrix(batch.column(0).slice(first, ROWS), width) - centre
                rows = np.column_stack([np.ones(len(rows)), rows])
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["products"])

    parts = numbers.select(vector.alias("v")).distinct().mapInArrow(gathered, "products array<double>")
    added = parts.select(F.posexplode("products").alias("at", "product")).groupBy("at").agg(F.sum("product").alias("product"))
    products = np.zeros((width + 1) ** 2)
    found = added.toArrow()
    products[found["at"].to_numpy()] = found["product"].to_numpy()
    products = products.reshape(width + 1, width + 1)
    n = int(products[0, 0])
    covariance = (products[1:, 1:] - np.outer(products[0, 1:], products[0, 1:]) / n) / n
    values, vectors = eigenvectors(covariance)
    values, vectors = values[:components], vectors[:, :components]
    varied = values > width * np.finfo(float).eps * max(values.max(initial=0), 1e-300)
    projection = np.where(varied, vectors / np.sqrt(np.where(varied, values, 1)), np.nan)
    spread = projection[:, varied].T @ covariance @ projection[:, varied]
    error = np.abs(spread - np.eye(len(spread))).max(initial=0)
    sums = [int(s) + n * int(c) for s, c in zip(products[0, 1:], centre)]
    return Whitening(n, sums, projection, values / (np.trace(covariance) or np.nan), float(error))


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 4, scale: int = 256) -> DataFrame:
    """Each usable vector's first whitened components, a row for each.

    Entries are judged as whole numbers x = floor(scale * entry). Returns the id column, `component`
    (from 1, by falling variance), `n` (different vectors), `deviation` (decimal: the sum over all
    entries of (n * x - their sum)^2, exactly), `whitened`, `explained` (the component's share of all
    variance) and `identity_error` (how far the whitened components' covariance is from the identity).
    """
    numbers = whole_numbers(vectors.select(F.col(f"`{id_column}`"), F.col(f"`{vector_column}`").alias("_vector")), "_vector", scale)
    kind = numbers.schema[0].dataType.simpleString()
    schema = f"`{id_column}` {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    model = fit(numbers, "_vector", components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    sent = vectors.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        width, count = own.projection.shape
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                some = batch.slice(first, ROWS)
                away = own.deviations(_matrix(some.column(1), width))
                squares = (away**2).sum(axis=1)
                exact = pa.array(squares).cast(pa.decimal128(38, 0)) if squares.dtype == np.int64 else pa.array(map(Decimal, squares), pa.decimal128(38, 0))
                whitened = (away / own.n).astype(np.float64) @ own.projection
                rows = np.repeat(np.arange(len(away)), count)
                each = lambda x: pa.array(np.tile(x, len(away)), from_pandas=True)
                columns = [
                    some.column(0).take(pa.array(rows)), each(np.arange(1, count + 1, dtype=np.int32)), each([own.n]).take(pa.array(rows)), exact.take(pa.array(rows)),
                    pa.array(whitened.ravel(), from_pandas=True), each(own.explained), each([own.identity_error]).take(pa.array(rows)),
                ]
                yield pa.RecordBatch.from_arrays(columns, [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return numbers.mapInArrow(work, schema)


def whitened_components(embeddings: DataFrame) -> DataFrame:
    """The first four whitened components of every embedding; a deviation beyond a long is null."""
    return whiten(embeddings).withColumn("deviation", F.col("deviation").try_cast("long"))
