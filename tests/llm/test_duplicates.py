"""Repeated passages and near duplicates against brute force, on texts made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np

from trialguard.llm import near_duplicates
from trialguard.llm.components import connected_components
from trialguard.llm.near_duplicates import document_groups, keep_one
from trialguard.llm.repeated_text import repeat_report, without_repeats
from trialguard.llm.suffix_sort import equal_windows


def repeats(texts):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + 200] for t in raw for i in range(len(t) - 199))
    for t in raw:
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(t, gone) if not g)
        yield len(t), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()


def test_repeated_passages(spark):
    draw = random.Random(4)
    noise = lambda n: "".join(draw.choice("ab cd") for _ in range(n))
    shared = [noise(300) for _ in range(6)]
    texts = [None, "", "x" * 199, "x" * 200, "y" * 201, "ab " * 300, noise(250)]
    for _ in range(60):
        parts = [draw.choice([noise(60), draw.choice(shared)[draw.randint(0, 99) : draw.randint(150, 300)], draw.choice(shared), "é"]) for _ in range(draw.randint(1, 6))]
        texts.append(noise(draw.randint(0, 9)) + "".join(parts))
    texts += [noise(draw.randint(0, 200)) + shared[1] + noise(draw.randint(0, 200)) for _ in range(120)]  # many around one passage
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [tuple(r)[1:] for r in repeat_report(docs).orderBy("doc_id").collect()] == list(repeats(texts))
    clashing = docs.selectExpr("doc_id", "text", "1 as kept", "2 as removed")
    assert without_repeats(clashing).columns == clashing.columns
    assert repeat_report(docs.limit(0)).collect() == []


def groups(texts):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    words = [re.findall(r"[^\x20\x09-\x0D]+", lower(t)) for t in texts]
    sets = [frozenset(zip(w, w[1:])) if len(w) > 1 else frozenset(w) for w in words]
    links = defaultdict(set)
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                links[a].add(b)
                links[b].add(a)
    found = {}
    for n in range(len(texts)):
        todo = [n] if n not in found else []
        while todo:
            if (at := todo.pop()) not in found:
                found[at] = n
                todo += links[at]
    return [(n, len(s), found[n], found[n] == n) for n, s in enumerate(sets)]


def test_near_duplicates(spark):
    draw = random.Random(7)
    some = [f"w{i}" for i in range(300)]
    originals = [[draw.choice(some) for _ in range(draw.randint(3, 80))] for _ in range(30)]
    texts = [None, "", "  ", "one", "One", "one two", "two one", "ONE two"]
    for _ in range(400):
        words = list(draw.choice(originals))
        for _ in range(draw.choice([0, 1, 1, 2, 4])):
            words[draw.randrange(len(words))] = draw.choice(some)
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [tuple(r) for r in document_groups(docs).orderBy("doc_id").collect()] == groups(texts)


def links_under_one_key(spark, texts):
    """Links between the texts, each a group of its own at first, if all share a key."""
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").selectExpr("id", "cast(text as binary) letters")
    classes = near_duplicates._described(docs, 2).selectExpr("id node", "id own", "set").localCheckpoint()
    near = classes.selectExpr("0L low", "node", "node component")
    return near_duplicates._links_outside(near, docs, classes, 2, 80)


def test_links_of_a_large_group_are_in_proportion_to_its_texts(spark):
    words = [f"w{i}" for i in range(60)]
    links = links_under_one_key(spark, [" ".join([*words, f"end{i}"]) for i in range(600)])
    found = connected_components(links).collect()
    assert len(found) == 600 and len({r.component for r in found}) == 1
    assert links.count() < 6 * 600


def test_groups_are_joined_whichever_pass_compares_their_texts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "OUTER_BLOCK", 5)
    monkeypatch.setattr(near_duplicates, "INNER_BLOCK", 4)
    monkeypatch.setattr(near_duplicates, "GROWTH", 2)
    chain = [" ".join(f"w{i}" for i in range(a, a + 40)) for a in [*range(0, 120, 4), *range(125, 190, 3), *range(300, 320, 2), 400]]
    found = {r.node: r.component for r in connected_components(links_under_one_key(spark, chain)).collect()}
    sides = defaultdict(set)
    for n, (_, _, group, _) in enumerate(groups(chain)):
        sides[group].add(n)
    ours = defaultdict(set)
    for n in range(len(chain)):
        ours[found.get(n, n)].add(n)
    assert sorted(map(sorted, ours.values())) == sorted(map(sorted, sides.values())) and len(sides) == 4


def test_one_row_stays_of_repeated_rows(spark):
    rows = [(5, "a b c d e f g", 1), (5, "a b c d e f g", 1), (None, "a b c d e f g", 2), (7, None, 3), (8, "other words stand here all alone", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    kept = keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.n for r in kept.collect()) in ([1, 3, 4], [2, 3, 4])


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    sides = defaultdict(set)
    for row in found:
        sides[row.component].add(row.node)
    assert sorted(map(sorted, sides.values())) == [list(range(51)), [100, 101, 102]]


def test_windows_that_differ_at_once_are_no_repeats():
    letters = np.frombuffer(bytes(range(250)) * 2, np.uint8)
    assert not equal_windows(letters, np.array([0, 9]), np.array([0, 0])).any()
    assert equal_windows(letters, np.array([3, 9, 253]), np.array([0, 0, 0])).tolist() == [True, False, True]
