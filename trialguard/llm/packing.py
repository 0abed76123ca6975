"""Packing tokenised documents into sequences of fixed length by vector best-fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of its pieces'
squared lengths). Pieces are placed longest first. Among the open sequences that have room for a
piece in every capacity, it goes to the one whose remaining capacities, weighted and as shares of
the whole, have the smallest norm after placing it; a tie goes to the one opened first. Where none
has room, a new sequence is opened.

Documents are dealt over Spark's tasks by hash, so that short ones fill the gaps of long ones however
they are stored. Each task packs its documents in rounds of a fixed number of tokens, so memory is
bounded. With the default capacities only tokens ever bind; the others are for callers that set them. A round leaves at most a few sequences part-filled
among thousands.

Null and empty texts consist of the end token alone. Repeated rows are packed as often as they
occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialguard.llm.bpe import BATCH_BYTES, _tokenizer, tokenizer_on_executors
from trialguard.llm.memory import released_after

#: Tokens that a task holds and packs at a time.
ROUND_TOKENS = 1 << 23
#: Sequences that one task may number.
TASK_SEQUENCES = 1 << 36


@dataclass(frozen=True)
class Capacities:
    """What a sequence holds, and how much each remaining share counts when choosing one."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


def best_fit(lengths: np.ndarray, room: Capacities) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece, by vector best-fit in order of falling length."""
    whole = np.array([room.tokens, room.documents, room.attention], np.float64)
    if len(lengths) and (lengths.max() > room.tokens or lengths.max() ** 2 > room.attention or room.documents < 1):
        raise ValueError("a piece is larger than a sequence")
    weights = np.array(room.weights)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left, number = np.empty((1024, 3)), np.empty(1024, np.int64)  # of the open sequences
    n_open = opened = 0
    order = np.argsort(-lengths, kind="stable")
    shortest = lengths.min() if len(lengths) else 0
    for piece in order:
        need = np.array([lengths[piece], 1, float(lengths[piece]) ** 2])
        rest = left[:n_open] - need
        fits = np.flatnonzero((rest >= 0).all(axis=1))
        if len(fits):
            at = fits[np.argmin(((rest[fits] / whole) ** 2) @ weights)]
        else:
            if n_open == len(left):
                left, number = np.concatenate([left, np.empty_like(left)]), np.concatenate([number, np.empty_like(number)])
            at, n_open = n_open, n_open + 1
            left[at], number[at] = whole, opened
            opened += 1
        sequence[piece], offset[piece] = number[at], room.tokens - left[at, 0]
        left[at] -= need
        if left[at, 0] < shortest or left[at, 1] < 1 or left[at, 2] < shortest**2:  # nothing fits any more
            left[at : n_open - 1], number[at : n_open - 1] = left[at + 1 : n_open].copy(), number[at + 1 : n_open].copy()
            n_open -= 1
    return sequence, offset


def pack(docs: DataFrame, capacities: Capacities = Capacities(), end_id: int = 0, id_column: str = "doc_id", text_column: str = "text", vocabulary_path: str | None = None) -> DataFrame:
    """Pieces of all documents with their place in a sequence.

    A document is its text's ids and then end_id; one longer than a sequence is cut into full
    pieces and a rest. Returns the id column, `piece` (from 0), `start` (ids before it in its
    document), `length`, `ids` (binary: little-endian unsigned 32-bit), `sequence_id` and `offset`.
    """
    rows = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("_text"))
    spread = F.xxhash64(id_column), F.xxhash64("_text")  # so that every task packs documents of all lengths
    rows = rows.repartition(*spread).sortWithinPartitions(*spread)
    tokenizer = tokenizer_on_executors(docs, vocabulary_path)
    kind = rows.schema[0].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()
    names = [id_column, "piece", "start", "length", "ids", "sequence_id", "offset"]

    def placed(pieces: list[tuple], first: int, key_type: pa.DataType) -> Iterator[pa.RecordBatch]:
        lengths = np.array([len(p[3]) // 4 for p in pieces], np.int64)
        sequence, offset = best_fit(lengths, capacities)
        step = max(1, BATCH_BYTES // (4 * capacities.tokens))
        for a in range(0, len(pieces), step):
            some = slice(a, a + step)
            ids, piece, start, tokens = zip(*pieces[some])
            columns = [pa.array(ids, key_type), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(lengths[some]), pa.array(tokens, pa.binary()), pa.array(sequence[some] + first), pa.array(offset[some])]
            yield pa.RecordBatch.from_arrays(columns, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer()
        first = TaskContext.get().partitionId() * TASK_SEQUENCES
        pieces: list[tuple] = []
        held, most = 0, 4 * capacities.tokens
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                ids = own.encode(text.as_py()) + end
                pieces += [(key.as_py(), n, at // 4, ids[at : at + most]) for n, at in enumerate(range(0, len(ids), most))]
                held += len(ids) // 4
                if held >= ROUND_TOKENS:
                    yield from placed(pieces, first, batch.schema.types[0])
                    first, pieces, held = first + len(pieces), [], 0
        if pieces:
            yield from placed(pieces, first, batch.schema.types[0])
        own.forget()

    return rows.mapInArrow(released_after(run, keep=_tokenizer), f"`{id_column}` {kind}, piece int, start long, length long, ids binary, sequence_id long, offset long")


def packed_pieces(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens, with a checksum of each piece's ids."""
    return pack(docs, vocabulary_path=vocabulary_path).withColumn("ids_crc32", F.crc32("ids")).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
