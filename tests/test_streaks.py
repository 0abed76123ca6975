"""Longest runs from combined summaries equal a plain count, also with one hot key."""

import random
from itertools import groupby

from pyspark.sql import functions as F

from trialguard.operators.streaks import longest_runs


def plain(rows):
    out = {}
    for key, some in groupby(sorted(r for r in rows if r[0] is not None), key=lambda r: r[0]):
        some = list(some)
        best, at, n = 0, None, 0
        for i, (_, _, flag) in enumerate(some):
            n = n + 1 if flag else 0
            if n > best:
                best, at = n, some[i - n + 1][1]
        out[key] = (len(some), sum(r[2] for r in some), best, at)
    return out


def test_longest_runs_with_a_hot_key(spark):
    draw = random.Random(8)
    rows = [("HOT" if n % 3 == 0 else None if n % 41 == 0 else f"K{draw.randrange(400)}", n, draw.random() < 0.7) for n in range(6_000)]
    rows += [("ALL", n, True) for n in range(3_000)] + [("NONE", n, False) for n in range(900)] + [("ONE", 5, True)]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "key string, n long, flag boolean")
    default = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    for batch in (default, "70"):  # keys that go on over partitions, and over many batches
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        found = longest_runs(table, "key", ["n"], "flag", F.col("n")).collect()
        assert {r[0]: tuple(r)[1:] for r in found} == plain(rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", default)
    assert longest_runs(table.limit(0), "key", ["n"], "flag", F.col("n")).count() == 0
