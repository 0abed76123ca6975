"""Counting the byte-level BPE tokens of texts without bringing the tokens back.

Texts are encoded in batches of about equal bytes, so one batch never holds many long texts. A
text longer than a batch is cut where the split pattern always starts a new piece: before a single
space between two characters that are not white space. Its parts' counts add up to the whole's.
Only lengths return to Spark, and there is no shuffle.

Null and empty texts have no tokens. Rows are kept as they are, repeated ones too.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialguard.llm.vocabulary import BYTE_VOCABULARY, vocabulary_text

#: Characters in a batch of texts, about.
BATCH_CHARACTERS = 1 << 19
SAFE_BORDER = re.compile(r"(?<=\S) (?=\S)")


@lru_cache(1)
def _tokenizer(vocabulary: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def safe_parts(text: str, size: int = BATCH_CHARACTERS) -> Iterator[str]:
    """The text in parts of about `size` characters whose token counts add up to the whole's."""
    start = 0
    while len(text) - start > size and (border := SAFE_BORDER.search(text, start + size)):
        yield text[start : border.start()]
        start = border.start()
    yield text[start:]


def balanced_batches(texts: Iterator[str | None], size: int = BATCH_CHARACTERS) -> Iterator[tuple[list[int], list[str]]]:
    """Batches of (row numbers, parts of their texts) of about `size` characters each."""
    rows: list[int] = []
    parts: list[str] = []
    held = 0
    for row, text in enumerate(texts):
        for part in safe_parts(text or "", size):
            if held and held + len(part) > size:
                yield rows, parts
                rows, parts, held = [], [], 0
            rows.append(row)
            parts.append(part)
            held += len(part)
    yield rows, parts


def count_tokens(docs: DataFrame, text_column: str = "text", vocabulary_path: str | None = None, result: str = "n_tokens") -> DataFrame:
    """The rows of docs without their text, with its length in bytes, `n_bytes`, and in tokens.

    Columns of docs named like the results are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary_text(vocabulary_path, BYTE_VOCABULARY))
    others = [c for c in docs.columns if c not in (text_column, "n_bytes", result)]
    rows = docs.select(*(F.col(f"`{c}`") for c in others), F.col(text_column).cast("string").alias("_text"))
    schema = docs.select(*(F.col(f"`{c}`") for c in others), F.lit(0).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias(result)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(sent.value)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            counts = [0] * batch.num_rows
            for numbers, parts in balanced_batches(t.as_py() for t in texts):
                for row, found in zip(numbers, tokenizer.encode_batch_fast(parts, add_special_tokens=False)):
                    counts[row] += len(found)
            n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], n_bytes, pa.array(counts, pa.int64())], schema.names)

    return rows.mapInArrow(run, schema)


def document_lengths(docs: DataFrame, limit: int = 512, vocabulary_path: str | None = None) -> DataFrame:
    """Per document its bytes, its tokens and whether it has more tokens than a model's window."""
    counted = count_tokens(docs.select("doc_id", "text"), vocabulary_path=vocabulary_path)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
