"""Telling the language of texts with a string kernel.

Two texts are alike if many of the same character sequences occur in both: the kernel is the number of
n-grams of one to three letters that they share, whatever their counts, over the geometric mean of
how many each has. Some of the known texts serve as landmarks; by Nyström's method, a text's kernel
values with them stand for it. On these, ridge regression learns each language against all others.

Texts are scored in batches. As this kernel is a product of normed rows of n-grams, the landmarks and
what was learned on them are multiplied once beforehand, and a batch takes one matrix product.

The fit uses at most a fixed number of texts, shared out evenly over the languages, but all of each
text; their n-grams are found where the texts are read. Each row is scored where it is read, too, so
nothing large is shuffled.

A text that is null or has no letter is `und` with score 0, and so is every text if no language could be
learned. Rows without a language teach nothing. Repeated rows are kept and scored alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "und"
LONGEST_NGRAM = 3
#: N-grams are hashed to 2 ** BITS columns.
BITS = 13
#: Known texts that the regression is fitted on, at most, and how many of them are landmarks.
SAMPLE = 2000
LANDMARKS = 400
#: Languages that are learned at most, the most frequent first.
LANGUAGES = 200
RIDGE = 1e-3
#: Texts in one matrix product.
AT_ONCE = 256
_FACTOR = np.uint32(2654435761)


def presence(texts: list[str]) -> np.ndarray:
    """A row for each text that has 1 in the column of each of its n-grams."""
    found = np.zeros((len(texts), 1 << BITS), np.float32)
    for row, text in zip(found, texts):
        letters = np.frombuffer(text.lower().encode("utf-32-le"), "<u4")
        hashed = letters * _FACTOR
        for n in range(1, LONGEST_NGRAM + 1):
            row[hashed >> np.uint32(32 - BITS)] = 1
            hashed = (hashed[:-1] + letters[n:]) * _FACTOR
    return found


def _normed(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.sqrt(rows.sum(axis=1, keepdims=True)), 1)


@dataclass(frozen=True)
class LanguageModel:
    """weights has a column for each language, to be multiplied with normed n-gram rows."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text, and its score from 0 to 1."""
        scores = _normed(presence(texts)) @ self.weights + self.bias
        best = scores.argmax(axis=1)
        return [self.languages[i] for i in best], np.clip(scores[np.arange(len(best)), best], 0, 1).astype(np.float64)


def fit(rows: np.ndarray, languages: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """Learn from the n-gram rows of texts whose languages are known.

    The landmarks are taken at equal steps, so rows should be in an order that has nothing to do with
    their language.
    """
    names, label = np.unique(languages, return_inverse=True)
    rows = _normed(rows.astype(np.float32))
    chosen = rows[np.linspace(0, len(rows) - 1, min(landmarks, len(rows))).astype(int)]
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(np.float64))
    kept = values > 1e-6 * values[-1]
    to_features = vectors[:, kept] / np.sqrt(values[kept])
    features = (rows @ chosen.T) @ to_features
    target = (label[:, None] == np.arange(len(names))).astype(np.float64)
    centre, share = features.mean(axis=0), target.mean(axis=0)
    inner = (features - centre).T @ (features - centre) + ridge * len(rows) * np.eye(features.shape[1])
    learned = np.linalg.solve(inner, (features - centre).T @ (target - share))
    return LanguageModel(names.tolist(), (chosen.T @ (to_features @ learned)).astype(np.float32), (share - centre @ learned).astype(np.float32))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def fit_on_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang", sample: int = SAMPLE) -> LanguageModel | None:
    """Learn from at most `sample` texts, drawn by a hash of their ids, evenly from all languages.

    None if no text with a letter has a known language.
    """
    known = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), F.col(language_column).cast("string").alias("lang"))
    known = known.where(F.col("lang").isNotNull() & has_letter(F.col("text"))).withColumn("drawn", F.xxhash64("id"))
    counts = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()
    if not counts:
        return None
    each = max(sample // len(counts), 1)
    # a little more than needed goes through the filter, so the window has few rows in each language
    rates = docs.sparkSession.createDataFrame([(r["lang"], min(1.0, 1.5 * each / r["count"] + 50 / r["count"])) for r in counts], "lang string, rate double")
    likely = known.join(F.broadcast(rates), "lang").where(F.pmod("drawn", F.lit(1 << 20)) < F.col("rate") * (1 << 20))

    def with_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.packbits(presence([t.as_py()])[0] > 0).tobytes() for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(packed, pa.binary())], ["lang", "drawn", "ngrams"])

    ngrams = likely.select("lang", "drawn", "text").mapInArrow(with_ngrams, "lang string, drawn long, ngrams binary")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("drawn", "ngrams"))
    found = ngrams.withColumn("place", place).where(F.col("place") <= each).toArrow().sort_by([("drawn", "ascending"), ("lang", "ascending"), ("place", "ascending")])
    rows = np.unpackbits(np.frombuffer(b"".join(found["ngrams"].to_pylist()), np.uint8)).reshape(-1, 1 << BITS)
    return fit(rows, found["lang"].to_pylist())


def with_language(docs: DataFrame, model: LanguageModel | None, text_column: str = "text") -> DataFrame:
    """docs with `lang_pred` and `score` in place of the text; columns of these names are replaced."""
    others = [c for c in docs.columns if c not in (text_column, "lang_pred", "score")]
    text = F.col(f"`{text_column}`").cast("string")
    rows = docs.select(*(F.col(f"`{c}`") for c in others), F.when(has_letter(text), text).alias("_text"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    if model is None:
        return rows.drop("_text").withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            names, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            known = np.flatnonzero(texts.is_valid().to_numpy(zero_copy_only=False))
            for first in range(0, len(known), AT_ONCE):
                some = known[first : first + AT_ONCE]
                found, scores[some] = sent.value.predict([texts[int(i)].as_py() for i in some])
                for i, name in zip(some, found):
                    names[i] = name
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores)], schema.names)

    return rows.mapInArrow(work, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's language is kept for testing: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(docs: DataFrame) -> DataFrame:
    """The language of every document, told by a model that never saw the held-out third."""
    model = fit_on_texts(docs.where(~held_out()))
    return with_language(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
