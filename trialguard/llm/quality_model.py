"""Scoring documents' quality with attention over their passages.

Each document is a bag of passages of equal size. A passage's features are the shares of its bytes
(each ASCII character apart, all others together) and how many of its words repeat the word one or
two places before. A small network encodes every passage; gated attention, learned from document
labels alone, weighs them; and the weighted passage representation gives the document's score. So
a document is judged by its telling passages, wherever in it they lie.

The network is fitted on the driver, on a bounded sample of labelled documents. The features of all
their passages are found where the texts are read, so no text itself reaches the driver. Every document
is scored whole, where it is read, without a shuffle.

Null and empty texts are one passage without bytes. Repeated rows score alike. Without labels of
both kinds there is nothing to learn: every score is then the share of good labels, or 1 if there
are no labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialguard.llm.memory import release

#: Characters in a passage.
PASSAGE = 512
FEATURES = 131
#: Labelled documents that the network is fitted on, at most.
SAMPLE = 4000
#: Passages of a text that are encoded at a time.
AT_ONCE = 4096
THRESHOLD = 0.7


def passage_features(text: str) -> np.ndarray:
    """A row of features for each passage of a text; one row for an empty text."""
    passages = [text[i : i + PASSAGE] for i in range(0, len(text), PASSAGE)] or [""]
    raw = [p.encode() for p in passages]
    sizes = np.array([len(r) for r in raw])
    letters = np.minimum(np.frombuffer(b"".join(raw), np.uint8), 128).astype(np.int64)
    letters += np.repeat(np.arange(len(raw)) * 129, sizes)
    found = np.empty((len(raw), FEATURES), np.float32)
    found[:, :129] = np.sqrt(np.bincount(letters, minlength=129 * len(raw)).reshape(-1, 129) / np.maximum(sizes, 1)[:, None])
    for n, passage in enumerate(passages):
        words = passage.split()
        for step in (1, 2):
            found[n, 128 + step] = sum(map(eq, words, words[step:])) / max(len(words) - step, 1)
    return found


def all_features(text: str | None) -> np.ndarray:
    """The features of all passages of a whole text, found part by part."""
    text, step = text or "", PASSAGE * AT_ONCE
    return np.concatenate([passage_features(text[i : i + step]) for i in range(0, max(len(text), 1), step)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Gated attention over encoded passages; weights hold the network's arrays by name."""

    weights: dict[str, np.ndarray]
    mean: np.ndarray
    spread: np.ndarray

    def passages(self, features: np.ndarray) -> tuple[np.ndarray, ...]:
        """Standardised features, encoded passages, both gates and the attention before softmax."""
        w, x = self.weights, np.clip((features - self.mean) / self.spread, -8, 8)
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        told, gate = np.tanh(h @ w["tell"]), _sigmoid(h @ w["gate"])
        return x, h, told, gate, (told * gate) @ w["attend"]

    def score(self, text: str | None) -> float:
        """The chance, from 0 to 1, that a document is good."""
        text, step = text or "", PASSAGE * AT_ONCE
        top, total, seen = -np.inf, 0.0, np.zeros(self.weights["encode"].shape[1])
        for i in range(0, max(len(text), 1), step):  # the softmax over all passages, summed part by part
            _, h, _, _, a = self.passages(passage_features(text[i : i + step]))
            new = max(top, a.max())
            e = np.exp(a - new)
            total, seen, top = total * np.exp(top - new) + e.sum(), seen * np.exp(top - new) + e @ h, new
        return float(_sigmoid(seen / total @ self.weights["score"] + self.weights["score_bias"])[()])


@dataclass
class ConstantModel:
    """For labels that teach nothing."""

    value: float

    def score(self, text: str | None) -> float:
        return self.value


def fit(texts: list[str], good: np.ndarray, width: int = 16, steps: int = 300, rate: float = 0.02, seed: int = 0) -> AttentionModel | ConstantModel:
    """Learn the network from whole texts and their labels."""
    return fit_passages([all_features(t) for t in texts], good, width, steps, rate, seed)


def fit_passages(bags: list[np.ndarray], good: np.ndarray, width: int = 16, steps: int = 300, rate: float = 0.02, seed: int = 0) -> AttentionModel | ConstantModel:
    """Learn the network from documents' passages and labels by Adam on the mean log-loss."""
    if len(set(good.tolist())) < 2:
        return ConstantModel(float(good.mean()) if len(good) else 1.0)
    starts = np.concatenate([[0], np.cumsum([len(b) for b in bags])[:-1]])
    bag = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    features = np.concatenate(bags)
    draw = np.random.default_rng(seed).normal
    w = {
        "encode": draw(0, 0.1, (FEATURES, width)), "encode_bias": np.zeros(width),
        "tell": draw(0, 0.3, (width, width)), "gate": draw(0, 0.3, (width, width)), "attend": draw(0, 0.3, width),
        "score": draw(0, 0.3, width), "score_bias": np.zeros(()),
    }
    model = AttentionModel(w, features.mean(axis=0), features.std(axis=0) + 0.01)
    weight = np.where(good == 1, 0.5 / good.mean(), 0.5 / (1 - good.mean())) / len(good)
    moved, squared = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}
    for step in range(1, steps + 1):
        x, h, told, gate, a = model.passages(features)
        e = np.exp(a - np.maximum.reduceat(a, starts)[bag])
        share = e / np.add.reduceat(e, starts)[bag]
        seen = np.add.reduceat(share[:, None] * h, starts)
        error = (_sigmoid(seen @ w["score"] + w["score_bias"]) - good) * weight
        to_seen = (error[:, None] * w["score"])[bag]
        by_share = (to_seen * h).sum(axis=1)
        to_a = share * (by_share - np.add.reduceat(share * by_share, starts)[bag])
        to_told = to_a[:, None] * w["attend"] * gate * (1 - told**2)
        to_gate = to_a[:, None] * w["attend"] * told * gate * (1 - gate)
        to_h = (share[:, None] * to_seen + to_told @ w["tell"].T + to_gate @ w["gate"].T) * (1 - h**2)
        slopes = {
            "encode": x.T @ to_h, "encode_bias": to_h.sum(axis=0), "tell": h.T @ to_told, "gate": h.T @ to_gate,
            "attend": to_a @ (told * gate), "score": error @ seen, "score_bias": error.sum(),
        }
        for k, slope in slopes.items():
            slope = slope + 1e-4 * w[k]
            moved[k] = 0.9 * moved[k] + 0.1 * slope
            squared[k] = 0.99 * squared[k] + 0.01 * slope**2
            w[k] = w[k] - rate * (moved[k] / (1 - 0.9**step)) / (np.sqrt(squared[k] / (1 - 0.99**step)) + 1e-8)
    return model


def fit_on_labels(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE, seed: int = 0) -> AttentionModel | ConstantModel:
    """Fit on at most `sample` labelled documents, drawn by a hash of their ids.

    labels has doc_id and the label, 0 or 1; other rows of it are ignored.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("_good"))
    drawn = known.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(sample)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(drawn), "doc_id").select("doc_id", "_good", "text")

    def with_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                found = pa.array([all_features(batch.column(2)[n].as_py()).tobytes()], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(n, 1), batch.column(1).slice(n, 1), found], ["doc_id", "_good", "features"])

    kind = texts.schema[0].dataType.simpleString()
    found = texts.mapInArrow(with_features, f"doc_id {kind}, _good int, features binary").groupBy("doc_id").agg(F.max("_good").alias("good"), F.min("features").alias("features"))
    rows = found.toArrow().sort_by("doc_id").to_pydict()
    bags = [np.frombuffer(f, np.float32).reshape(-1, FEATURES) for f in rows["features"]]
    return fit_passages(bags, np.array(rows["good"], np.float64), seed=seed)


def score_documents(docs: DataFrame, model: AttentionModel | ConstantModel, text_column: str = "text", result: str = "score") -> DataFrame:
    """docs with each whole text's score from 0 to 1; a column of that name is replaced."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for some in texts:
            yield pa.array([sent.value.score(t.as_py()) for t in some], pa.float64())
        release()

    return docs.withColumn(result, scored(F.col(text_column).cast("string")))


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for testing: a quarter of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model that never saw the held-out quarter's labels."""
    model = fit_on_labels(docs, labels.where(~held_out()))
    scored = score_documents(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
