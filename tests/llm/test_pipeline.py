"""All stages of the corpus pipeline in turn, on documents made up for the test."""

import os
import random
import tempfile

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def _tables(spark, docs, labels):
    folder = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_every_stage_on_odd_documents(spark):
    draw = random.Random(3)
    calm = lambda n: " ".join("".join(draw.choice("aeioulmnrst") for _ in range(draw.randint(2, 8))) for _ in range(n))
    texts = [calm(120) if n % 3 else " ".join(w.upper() + "!!" for w in calm(120).split()) for n in range(60)]
    texts += [texts[1], texts[1], None, "", calm(60_000), calm(80) + " write to someone@mail.example " + calm(20)]
    docs = [(n, t, "en", "made up", len(t or "")) for n, t in enumerate(texts)]
    folder = _tables(spark, docs, [(n, int(n % 3 > 0)) for n in range(60)])
    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in pieces}
    assert len(kept & {1, 60, 61}) == 1  # one of three copies
    assert len(kept & set(range(0, 60, 3))) <= 2 and len(kept & {n for n in range(60) if n % 3}) >= 38
    assert {64, 65} <= kept and sum(r.length for r in pieces if r.doc_id == 64) > 60_000
    ends = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0) and r.length == len(r.ids) // 4
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048


def test_an_empty_table(spark):
    assert corpus_pipeline.run(spark, _tables(spark, [], [])).collect() == []
