"""Tokens: exact agreement with the tokenizers library, and packing within every capacity."""

import os
import random
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from trialguard.llm.bpe import WordTokenizer, encode_and_decode, token_digests
from trialguard.llm.memory import kept_between_tasks, released_after
from trialguard.llm.packing import Capacities, best_fit, pack
from trialguard.llm.token_counts import count_tokens, safe_parts
from trialguard.llm.vocabulary import BYTE_VOCABULARY, WORD_VOCABULARY, vocabulary_text

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

# made up for the tests: white space of all kinds, special tokens' strings, odd letters, long runs
ODD = [None, "", " ", "a\x1cb  c", "don't I'LL 're x'D", "ΟΔΟΣ Σ", "é ́x", "<|endoftext|>Hi<|startoftext|> <|endo", "中文字 日本", "😀a1234 ½", "İstanbul ŉ ǆ", "x​z", "!" * 40, "ab" * 300, "</w> a</w>b", "x\x85y"]
_draw = random.Random(2)
ODD += ["".join(_draw.choice("abcdefghi the'sé1 !ñ") for _ in range(200)) for _ in range(200)]


def library(name):
    return Tokenizer.from_str(vocabulary_text(None, name))


def test_word_tokens_equal_the_library():
    own, known = WordTokenizer(vocabulary_text(None, WORD_VOCABULARY)), library(WORD_VOCABULARY)
    for text in ODD:
        ids = known.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids, text
        assert own.decode(own.encode(text)).decode() == known.decode(ids, skip_special_tokens=False), text


def test_encoding_keeps_rows(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, None)], "doc_id long, text string")
    assert encode_and_decode(docs).count() == 3
    assert sorted(r.n_tokens for r in token_digests(docs).collect()) == [0, 2, 2]
    assert token_digests(docs.limit(0)).collect() == []


def test_counts_equal_the_library_also_for_cut_texts(spark):
    known = library(BYTE_VOCABULARY)
    docs = spark.createDataFrame([(n, t, 7) for n, t in enumerate(ODD)], "doc_id long, text string, n_bytes int")
    for row in count_tokens(docs).collect():
        assert row.n_tokens == len(known.encode(ODD[row.doc_id] or "").ids)
    text = " ".join(t for t in ODD if t)
    parts = list(safe_parts(text, 100))
    assert "".join(parts) == text and len(parts) > 10
    assert sum(len(known.encode(p).ids) for p in parts) == len(known.encode(text).ids)


def test_best_fit_keeps_every_capacity():
    lengths = np.random.default_rng(0).integers(1, 101, 2000)
    room = Capacities(tokens=100, documents=5, attention=9000)
    with pytest.raises(ValueError):
        best_fit(np.array([101]), room)
    lengths = np.minimum(lengths, 90)
    sequence, offset = best_fit(lengths, room)
    for s in range(sequence.max() + 1):
        own = np.flatnonzero(sequence == s)
        own = own[np.argsort(offset[own])]
        assert offset[own].tolist() == (np.cumsum(lengths[own]) - lengths[own]).tolist()
        assert lengths[own].sum() <= 100 and len(own) <= 5 and (lengths[own] ** 2).sum() <= 9000


def test_packing_holds_every_token_once(spark):
    known = library(WORD_VOCABULARY)
    texts = ODD + ["word " * 5000]
    pieces = pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for n, text in enumerate(texts):
        own = sorted((p.start, p.ids) for p in pieces if p.doc_id == n)
        ids = np.frombuffer(b"".join(i for _, i in own), "<u4").tolist()
        assert ids == [*known.encode(text or "", add_special_tokens=False).ids, 0]
    total = sum(p.length for p in pieces)
    assert len({p.sequence_id for p in pieces}) <= total // 2048 + 2 * spark.sparkContext.defaultParallelism


def test_short_documents_fill_the_gaps_of_long_ones_stored_elsewhere(spark):
    count = lambda n: [(k, "a " * n) for k in range(40)]
    rows = [(f"long{k}", t) for k, t in count(700)] + [(f"short{k}", t) for k, t in count(300)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 8), "doc_id string, text string")
    capacities = Capacities(tokens=max(r.length for r in pack(docs.where("doc_id = 'long0'"), Capacities(tokens=1 << 16)).collect()) * 3 // 2)
    assert pack(docs, capacities).select("sequence_id").distinct().count() <= 42


def test_what_tasks_keep_goes_after_a_task_of_another_kind():
    cached = kept_between_tasks(lru_cache(1)(lambda name: [name]))
    first = cached("a")
    assert list(released_after(iter, keep=cached)([1, 2])) == [1, 2] and cached("a") is first
    assert list(released_after(iter)([])) == [] and cached("a") is not first
