"""Removing passages of WINDOW bytes or more that occur anywhere else in a corpus.

Every byte that lies in a repeated window of WINDOW bytes goes; all are judged on the input texts,
and windows never cross documents. The work is dealt out so that whole texts move twice only:

1. Texts are scanned in place. Each is cut into runs of windows whose place depends only on the
   bytes around them (see anchors), and runs whose core occurs once in the corpus are done with.
2. Runs of equal bytes are repeated as a whole. Only where runs share their core but differ around
   it do their texts have to be compared: these are gathered by core and put in order by
   deep-shallow suffix sorting (see suffix_sort). A core that very many different texts surround is
   first cut into finer runs, equal ones of which are combined.
3. The repeated windows are joined to the texts, which are cut there.

Strings are told apart by 128 bits of hashes where they are not compared as such.

Null and empty texts, and texts shorter than WINDOW, stay as they are. Repeated rows count as
repetitions of each other, so long texts that occur twice are removed in both. Input columns named
like the results are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialguard.llm.anchors import PLACE_BITS, RUN, WINDOW, window_runs
from trialguard.llm.memory import released_after
from trialguard.llm.stored import stored, text_key
from trialguard.llm.suffix_sort import equal_windows

#: Bytes that a task looks at together; longer texts are cut, with WINDOW - 1 bytes in both parts.
SCAN_BYTES = (1 << PLACE_BITS) - 1
SORT_BYTES = 4 << 20
#: Keys up to which repeated cores are sent to all executors (16 MB); more are joined by shuffling.
BROADCAST_KEYS = 2_000_000
#: Different runs around one core from which it is cut finer, and the windows in a run then.
MANY, FINE = 64, 8

RUNS = "h1 long, h2 long, start int, windows int, lead int, core long, full long"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def runs(parts: list[tuple]) -> pa.RecordBatch:
        number, start, *rest = window_runs([p[3] for p in parts])
        h1, h2, begins = (np.array([p[i] for p in parts], np.int64) for i in range(3))
        columns = [h1[number], h2[number], (start + begins[number]).astype(np.int32), *(r.astype(np.int32) for r in rest[:2]), *rest[2:]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in RUNS.split(", ")])

    parts, held = [], 0
    for batch in batches:
        for h1, h2, text in zip(*batch.columns):
            h1, h2, letters = h1.as_py(), h2.as_py(), text.as_py()
            for begin in range(0, max(len(letters) - WINDOW + 1, 0), SCAN_BYTES - WINDOW + 1):
                part = letters[begin : begin + SCAN_BYTES]
                if held + len(part) > SCAN_BYTES:
                    yield runs(parts)
                    parts, held = [], 0
                parts.append((h1, h2, begin, part))
                held += len(part)
    if parts:
        yield runs(parts)


def _sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of each run's text; all runs with one key follow each other."""

    def ranges(rows: list[tuple]) -> pa.RecordBatch:
        letters = np.frombuffer(b"".join(r[2] for r in rows), np.uint8)
        count = np.array([r[3] for r in rows])
        begins = np.cumsum([0] + [len(r[2]) for r in rows[:-1]])
        row = np.repeat(np.arange(len(rows)), count)
        place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        keys = np.unique(np.array([r[0] for r in rows]), return_inverse=True)[1]
        lead = np.array([r[4] for r in rows])
        found = equal_windows(letters, begins[row] + place, keys[row] * RUN + lead[row] - place)
        found |= np.array([r[5] for r in rows])[row] > 1
        # a range begins where the window before is no hit or another run's
        new = np.concatenate([[True], row[1:] != row[:-1]])
        begin = np.flatnonzero(found & (new | ~np.concatenate([[False], found[:-1]])))
        end = np.flatnonzero(found & np.concatenate([new[1:] | ~found[1:], [True]])) + 1
        own = row[begin]
        columns = [np.array([r[i] for r in rows], np.int64)[own] for i in (0, 1)]
        columns += [place[begin].astype(np.int32), (place[begin] + end - begin).astype(np.int32)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "piece", "a", "b"])

    rows, held = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if held > SORT_BYTES and row[0] != rows[-1][0]:
                yield ranges(rows)
                rows, held = [], 0
            rows.append(row)
            held += len(row[2])
    if rows:
        yield ranges(rows)


def _compared(texts: DataFrame, contents: DataFrame) -> DataFrame:
    """(core, full, a, b): repeated windows of runs that share their core but differ around it."""
    several = contents.groupBy("core").agg(F.count("*").alias("around")).where("around > 1")
    open_runs = contents.join(several, "core").select("run.h1", "run.h2", F.struct("core", "full", "n", "around", "run.start", "run.windows", "run.lead").alias("r"))
    wanted = open_runs.groupBy("h1", "h2").agg(F.collect_list("r").alias("runs"))
    letters = texts.groupBy("h1", "h2").agg(F.first("letters").alias("letters"))
    runs = letters.join(wanted, ["h1", "h2"]).select("letters", F.explode("runs").alias("r"))
    runs = runs.select("r.*", F.expr(f"substring(letters, r.start + 1, r.windows + {WINDOW - 1})").alias("text"))
    # finer runs hold the windows that start at most FINE - 1 bytes apart, counted from the core
    cut = f"if(around > {MANY}, sequence((lead - windows + 1) div {FINE}, lead div {FINE}), array(-1))"
    runs = runs.withColumn("q", F.explode(F.expr(cut)))
    first, last = f"if(q < 0, lead, least(lead, q * {FINE} + {FINE - 1}))", f"if(q < 0, lead - windows + 1, greatest(lead - windows + 1, q * {FINE}))"
    runs = runs.withColumns({"first": F.expr(first), "last": F.expr(last)})
    pieces = runs.select(
        "core", "full", "n", (F.col("lead") - F.col("first")).alias("skipped"), F.col("first").alias("lead"), (F.col("first") - F.col("last") + 1).alias("windows"),
        F.expr(f"if(q < 0, core, xxhash64(core, q, substring(text, lead - q * {FINE} + 1, {WINDOW - FINE + 1})))").alias("key"),
        F.expr(f"substring(text, lead - first + 1, first - last + {WINDOW})").alias("text"),
    ).withColumn("piece", F.xxhash64("text", "lead"))
    pieces = stored(pieces, "compared-runs")
    different = pieces.groupBy("key", "piece").agg(F.min("text").alias("text"), F.min("windows").alias("windows"), F.min("lead").alias("lead"), F.sum("n").alias("n"))
    dealt = different.select("key", "piece", "text", "windows", "lead", "n").repartition("key").sortWithinPartitions("key")
    hits = dealt.mapInArrow(released_after(_sort), "key long, piece long, a int, b int")
    back = pieces.select("core", "full", "skipped", "key", "piece").join(hits, ["key", "piece"])
    return back.select("core", "full", (F.col("a") + F.col("skipped")).alias("a"), (F.col("b") + F.col("skipped")).alias("b"))


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """(h1, h2, ranges): the byte ranges of each text that occur elsewhere, possibly overlapping.

    texts has h1, h2 and letters (binary).
    """
    runs = texts.where(F.length("letters") >= WINDOW).select("h1", "h2", "letters").mapInArrow(released_after(_scan), RUNS)
    cores = stored(runs.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"), "repeated-cores")
    shared = runs.join(F.broadcast(cores) if cores.count() <= BROADCAST_KEYS else cores, "core")
    shared = stored(shared.groupBy("h1", "h2", "start", "windows", "lead", "core", "full").agg(F.count("*").alias("n")), "shared-runs")
    contents = shared.groupBy("core", "full").agg(F.sum("n").alias("n"), F.min(F.struct("h1", "h2", "start", "windows", "lead")).alias("run"))
    contents = stored(contents, "run-contents")
    whole = contents.where("n > 1").select("core", "full", F.lit(0).alias("a"), F.col("run.windows").alias("b"))
    parts = _compared(texts, contents).join(whole.select("core", "full"), ["core", "full"], "left_anti")
    ranges = shared.join(whole.unionByName(parts), ["core", "full"])
    ranges = ranges.select("h1", "h2", F.struct((F.col("start") + F.col("a")).alias("a"), (F.col("start") + F.col("b") + WINDOW - 1).alias("b")).alias("r"))
    return ranges.groupBy("h1", "h2").agg(F.sort_array(F.collect_list("r")).alias("ranges"))


def _merged(ranges: pa.Scalar) -> list[tuple[int, int]]:
    """Disjoint ranges with a gap between them, from sorted ones."""
    merged: list[tuple[int, int]] = []
    for r in ranges.as_py() or ():
        if merged and r["a"] <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], r["b"])
        else:
            merged.append((r["a"], r["b"]))
    return merged


def _cut(letters: pa.Array, ranges: pa.Array) -> pa.Array:
    kept, removed = [], []
    for text, some in zip(letters, ranges):
        spans, text = _merged(some), text.as_py()
        edges = [0, *(x for span in spans for x in span), len(text)]
        kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        removed.append([{"a": a, "b": b} for a, b in spans])
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())])))], ["letters", "removed"])


RANGES = "array<struct<a: int, b: int>>"


def remove_repeats(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """docs with `kept` (binary: the text's bytes that stay) and `removed` (ranges of bytes)."""
    letters = F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary")
    marked = docs.drop("kept", "removed").withColumn("_letters", letters).withColumns({f"_{k}": v for k, v in text_key(F.col("_letters")).items()})
    texts = marked.select(F.col("_h1").alias("h1"), F.col("_h2").alias("h2"), F.col("_letters").alias("letters"))
    ranges = stored(repeated_ranges(texts).select(F.col("h1").alias("_h1"), F.col("h2").alias("_h2"), "ranges"), "repeated-ranges").withColumnRenamed("ranges", "_ranges")
    joined = marked.join(ranges, ["_h1", "_h2"], "left")
    nothing = F.struct(F.col("_letters").alias("letters"), F.array().cast(RANGES).alias("removed"))
    cut_out = F.arrow_udf(_cut, f"struct<letters: binary, removed: {RANGES}>")
    cut = joined.withColumn("_cut", F.when(F.col("_ranges").isNull(), nothing).otherwise(cut_out("_letters", "_ranges")))
    own = [F.col(f"`{c}`") for c in docs.columns if c not in ("kept", "removed")]
    return cut.select(*own, F.col("_cut.letters").alias("kept"), F.col("_cut.removed").alias("removed"))


def without_repeats(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """docs with repeated passages cut out of their texts; a character cut in two goes whole."""

    def readable(letters: pa.Array) -> pa.Array:
        return pa.array([t.as_py().decode("utf-8", "ignore") for t in letters], pa.string())

    cut = remove_repeats(docs, text_column)
    text = F.when(F.size("removed") > 0, F.arrow_udf(readable, "string")("kept")).otherwise(F.col(text_column))
    return cut.withColumn(text_column, text).select(*(F.col(f"`{c}`") for c in docs.columns))


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document how much of its text occurs elsewhere, and a digest of the rest."""
    cut = remove_repeats(docs.select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["b"] - r["a"])
    return cut.select("doc_id", (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
