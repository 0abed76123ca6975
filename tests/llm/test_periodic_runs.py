"""Periodic runs: equal to brute force on small alphabets, on rows made up for the tests."""

import hashlib
import random

from trialguard.llm.periodic_runs import collapse, find_runs, lyndon_lengths, run_report, with_runs


def plain_lyndon_lengths(letters):
    is_lyndon = lambda w: all(w < w[k:] for k in range(1, len(w)))
    n = len(letters)
    return [max(j - i for j in range(i + 1, n + 1) if is_lyndon(letters[i:j])) for i in range(n)]


def plain_runs(letters, least):
    found, n = [], len(letters)
    for period in range(1, n // 2 + 1):
        same = [letters[i] == letters[i + period] for i in range(n - period)] + [False]
        start = 0
        for end, agrees in enumerate(same):
            if not agrees:
                length = end - start + period
                inner = letters[start : start + length]
                smallest = not any(all(inner[i] == inner[i + q] for i in range(length - q)) for q in range(1, period))
                if length >= max(2 * period, least) and smallest:
                    found.append((start, length, period))
                start = end + 1
    return sorted(found)


def test_groups_give_the_lyndon_array_in_both_orders():
    draw = random.Random(1)
    for _ in range(2000):
        letters = [draw.randint(0, draw.choice((1, 2, 5))) for _ in range(draw.randint(1, 12))]
        for sign in (1, -1):
            signed = [sign * c for c in letters]
            places = [[i for i, c in enumerate(signed) if c == v] for v in sorted(set(signed))]
            assert lyndon_lengths(places, len(signed)) == plain_lyndon_lengths(signed)


def test_runs_equal_brute_force():
    draw = random.Random(2)
    for _ in range(3000):
        letters = [draw.randint(0, draw.choice((1, 2, 5))) for _ in range(draw.randint(0, 50))]
        if letters and draw.random() < 0.5:
            start, period = draw.randrange(len(letters)), draw.randint(1, 9)
            letters = [c if i < start + period else letters[start + (i - start) % period] for i, c in enumerate(letters)]
        for least in (2, 12):
            assert find_runs(letters, least) == plain_runs(letters, least)


def test_long_texts_and_odd_rows(spark):
    once = "one two three four five six seven"
    texts = [None, "", " \n", once, "a " * 11, "a " * 12, f"{once}\n{once}\tend", "x " + "ab cd " * 200_000, "a\x0bb c " * 8]
    docs = spark.createDataFrame([(n, t, 5) for n, t in enumerate(texts)] * 2, "doc_id long, text string, runs int")
    found = {r.doc_id: r for r in with_runs(docs).collect()}
    assert [[tuple(x) for x in found[n].runs] for n in range(9)] == [[], [], [], [], [], [(0, 12, 1)], [(0, 14, 7)], [(1, 400_000, 2)], [(0, 16, 2)]]
    assert [found[n].collapsed for n in range(9)] == ["", "", "", once, "a " * 10 + "a", "a", once + " end", "x ab cd", "a b c"]
    report = run_report(docs).collect()
    assert len(report) == 18 and run_report(docs.limit(0)).collect() == []
    row = next(r for r in report if r.doc_id == 6)
    lines, text = hashlib.sha256(b"0,14,7\n").hexdigest(), hashlib.sha256((once + " end").encode()).hexdigest()
    assert tuple(row) == (6, 1, 0, 14, 7, 2000, lines, text)
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(next(r for r in report if r.doc_id == 0)) == (0, 0, None, None, None, None, nothing, nothing)


def test_ties_go_to_the_first_run_and_each_run_keeps_its_first_period(spark):
    text = " ".join(["a", "b"] * 6 + ["c"] + ["d"] * 12)
    row = run_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 0, 12, 2, 6000)
    words = text.encode().split()
    assert collapse(words, find_runs(words)) == b"a b c d"
