"""Quality jobs from labels to verdicts, on rows made up for the tests."""

import math
import random
import re
import zlib
from collections import Counter

from trialguard.llm import quality_rules
from trialguard.llm.quality_model import fit_on_labels, quality_scores
from trialguard.llm.quality_rules import document_verdicts, log_ratios


def _documents(count, seed):
    """Calm texts are good; those with a shouted part are bad."""
    draw = random.Random(seed)
    calm = lambda n: " ".join("".join(draw.choice("aeioulmnrst") for _ in range(draw.randint(2, 8))) for _ in range(n))
    loud = lambda n: " ".join(w.upper() + "!!" for w in calm(n).split())
    return [(n, calm(250) if n % 3 else calm(120) + " " + loud(90) + " " + calm(40), int(n % 3 > 0)) for n in range(count)]


def test_held_out_labels_teach_nothing_and_are_predicted(spark):
    rows = _documents(240, 1)
    docs = spark.createDataFrame([(n, t) for n, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = [(n, y) for n, _, y in rows]
    held = {n for n, _ in labels if zlib.crc32(str(n).encode()) % 4 == 2}
    found = {r.doc_id: r for r in quality_scores(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()}
    assert {n for n, r in found.items() if r.held_out} - {900, 901} == held and len(found) == 242
    assert sum(found[n].predicted == y for n, y in labels if n in held) >= 0.9 * len(held)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found.values())
    turned = spark.createDataFrame([(n, 1 - y if n in held else y) for n, y in labels], "doc_id long, quality int")
    assert {r.doc_id: r for r in quality_scores(docs, turned).collect()} == found


def test_the_end_of_very_long_labelled_texts_is_learned(spark):
    quiet = "tea and milk are fine. " * 95_000  # over 2,097,152 characters
    rows = [(n, quiet + ("" if n % 2 else "NO!! " * 400), n % 2) for n in range(4)]
    docs = spark.createDataFrame([(n, t) for n, t, _ in rows], "doc_id long, text string")
    model = fit_on_labels(docs, spark.createDataFrame([(n, y) for n, _, y in rows], "doc_id long, quality int"))
    assert model.score(rows[1][1]) > 0.7 > 0.3 > model.score(rows[0][1])


def test_likelihood_ratio_equals_brute_force(spark):
    rows = _documents(40, 2) + [(100, None, 1), (101, "", 0)]
    docs = spark.createDataFrame([(n, t) for n, t, _ in rows], "doc_id long, text string")
    good = spark.createDataFrame([(n, y) for n, _, y in rows], "doc_id long, quality int")
    ratios = log_ratios(docs, good.where("quality = 1")).first().ratios

    grams = {}
    for n, text, _ in rows:
        tokens = re.findall(r"[a-z0-9]+|[^a-z0-9\s]+", (text or "").lower())
        grams[n] = [(t,) for t in tokens] + list(zip(tokens, tokens[1:]))
    every = sorted({g for some in grams.values() for g in some})
    hashed = spark.createDataFrame([(i, list(g)) for i, g in enumerate(every)], "i int, g array<string>")
    hashed = hashed.selectExpr("i", f"pmod(if(size(g) = 1, xxhash64(g[0]), xxhash64(g[0], get(g, 1))), {quality_rules.BUCKETS}) as b")
    bucket = {every[r.i]: r.b for r in hashed.collect()}
    corpus, trusted = Counter(), Counter()
    for n, _, y in rows:
        corpus.update(bucket[g] for g in grams[n])
        trusted.update(bucket[g] for g in grams[n] if y)
    share = lambda counts, b: (counts[b] + 1) / (counts.total() + quality_rules.BUCKETS)
    plain = {b: math.log(share(trusted, b) / share(corpus, b)) for b in corpus}
    assert all(abs(ratios[b] - r) < 1e-5 for b, r in plain.items())
    for row in document_verdicts(docs, good).collect():
        score = sum(plain[bucket[g]] for g in grams[row.doc_id]) / max(len(grams[row.doc_id]), 1)
        assert abs(row.ratio_score - score) < 1e-5
        assert row.kept == (not row.base_failed and row.ratio_score >= quality_rules.LEAST_SCORE)
    many = spark.range(60_000).selectExpr("id as doc_id", "concat('word', id) as text")
    assert log_ratios(many, many).first().ratios == [0.0] * len(ratios)  # all are trusted, and all count
