"""Grouping documents whose sets of word shingles are alike.

1. Texts are scanned in place. Documents with equal sets form a class, and each class has a MinHash
   signature. Signatures that differ in few symbols share a key (see signatures), so candidates are
   found by equality alone.
2. Among the classes that share a key, each is compared with the first one, its most frequent such
   partner. Large groups of near copies mostly come together here, with one link for each member.
3. Where a key still holds classes of several groups, those outside its main group are compared
   with all of its classes, in blocks of bounded size and in passes. Groups are joined after each
   pass. So no link between groups is lost, while pairs are never listed: only links that join two
   groups return.

Every link is confirmed on the full sets, and groups are the connected components of the links.

Null and empty texts, and texts without words, have no shingles and are alone. A text with fewer
words than a shingle has one shingle, its whole sequence of words. Repeated rows belong to one
group, whose kept row is the one with the smallest id; rows without an id are grouped by it last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialguard.llm.components import connected_components
from trialguard.llm.memory import released_after
from trialguard.llm.signatures import chunk_keys, digest, low_bits, shingles, signature
from trialguard.llm.stored import stored

#: Bytes of text that a task works on together.
SCAN_BYTES = 1 << 20
#: At a similarity of 0.8 a signature's last bits differ in 5 places on average, in more than this with a chance of 1e-5.
DIFFERENT_BITS = 18
#: Classes up to which those in candidate pairs are sent to all executors; more are joined by shuffling.
BROADCAST_ROWS = 500_000
#: Classes in the blocks that are compared with each other, about.
OUTER_BLOCK, INNER_BLOCK = 32, 128
#: How many times as many blocks have been compared after each pass.
GROWTH = 8


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Batches with their last column's texts as bytes, about SCAN_BYTES at a time."""
    for batch in batches:
        first, texts, held = 0, [], 0
        for n, text in enumerate(batch.column(batch.num_columns - 1), 1):
            texts.append(text.as_py() or b"")
            held += len(texts[-1])
            if held >= SCAN_BYTES or n == batch.num_rows:
                yield batch.slice(first, n - first), texts
                first, texts, held = n, [], 0


def _described(docs: DataFrame, size: int) -> DataFrame:
    """(id, set, n, bits, keys) of every row of docs, which has id and letters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _in_parts(batches):
            sets = shingles(texts, size)
            symbols = np.array([signature(s) for s in sets])
            keys = chunk_keys(symbols)
            listed = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), pa.array(keys.ravel()))
            columns = [batch.column(0), pa.array([digest(s) for s in sets], pa.binary()), pa.array([len(s) for s in sets], pa.int64()), pa.array(low_bits(symbols)), listed]
            yield pa.RecordBatch.from_arrays(columns, ["id", "set", "n", "bits", "keys"])

    return docs.mapInArrow(released_after(run), f"id {docs.schema['id'].dataType.simpleString()}, set binary, n long, bits long, keys array<long>")


def _few(rows: DataFrame) -> DataFrame:
    """rows, marked for sending to all executors if they are few."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _full_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """Each wanted class's `node` and 64-bit shingles, read from one of its documents."""
    rows = docs.join(_few(wanted), docs["id"].eqNullSafe(wanted["own"])).select("node", "set", "letters")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _in_parts(batches):
            sets = shingles(texts, size)
            right = np.array([digest(s) == d.as_py() for s, d in zip(sets, batch.column(1))], bool)  # ids can repeat
            packed = pa.array([s.astype("<u8").tobytes() for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), packed], ["node", "shingles"]).filter(pa.array(right))

    return rows.mapInArrow(released_after(run), "node long, shingles binary").dropDuplicates(["node"])


def _confirmed(pairs: DataFrame, docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose full sets are alike enough."""
    ends = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(classes.select("node", "own", "set"), "node"), "compared-classes")
    sets = stored(_full_sets(docs, ends, size), "shingle-sets")
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a").join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")

    def alike(xs: pa.Array, ys: pa.Array) -> pa.Array:
        found = []
        for x, y in zip(xs, ys):
            x, y = np.frombuffer(x.as_py(), "<u8"), np.frombuffer(y.as_py(), "<u8")
            common = len(np.intersect1d(x, y, assume_unique=True))
            found.append(100 * common >= percent * (len(x) + len(y) - common))
        return pa.array(found, pa.bool_())

    return stored(both.where(F.arrow_udf(alike, "boolean")("x", "y")).select("a", "b"), "links")


def _compare(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def alike(outer: list[dict], inner: list[dict]) -> np.ndarray:
        """Whether each outer class and each inner one are alike."""
        sets = [[np.frombuffer(c["shingles"], "<u8") for c in side] for side in (outer, inner)]
        known = np.unique(np.concatenate(sets[0]))
        tables = []
        for side in sets:
            table = np.zeros((len(side), len(known)), np.float32)
            for row, values in enumerate(side):
                at = np.minimum(np.searchsorted(known, values), len(known) - 1)
                table[row, at[known[at] == values]] = 1
            tables.append(table)
        common = tables[0] @ tables[1].T
        sizes = [np.array([len(s) for s in side]) for side in sets]
        return 100 * common >= percent * (sizes[0][:, None] + sizes[1] - common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined = {}  # groups that this task has linked, each with another one of its component

        def top(group: int) -> int:
            while (above := joined.get(group, group)) != group:
                joined[group] = joined.get(above, above)
                group = above
            return group

        for batch in batches:
            for outer, inner in zip(*batch.columns):
                outer, inner, found = outer.as_py(), inner.as_py(), []
                for x, y in zip(*np.nonzero(alike(outer, inner))):
                    a, b = top(outer[x]["component"]), top(inner[y]["component"])
                    if a != b:
                        joined[a] = b
                        found.append((a, b))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])

    return run


def _with_main(near: DataFrame, settled: Column) -> DataFrame:
    """near, with whether a class is `inside` the main group of its keys, and how many are `outside`.

    The main group is the one with classes that were inside before, else the largest. Where it isn't
    settled yet, all classes are outside.
    """
    groups = near.groupBy("low", "component").agg(F.count_if("inside").alias("before"), F.count("*").alias("n"))
    groups = groups.groupBy("low").agg(F.max(F.struct("before", "n", "component")).alias("main"), F.sum("n").alias("all"))
    inside = settled & (F.col("component") == F.col("main.component"))
    outside = F.col("all") - F.when(settled, F.col("main.n")).otherwise(0)
    return near.join(groups, "low").select("low", "node", "component", "parts", inside.alias("inside"), outside.alias("outside"))


def _links_outside(near: DataFrame, docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between groups that share keys.

    near has (low, node, component): the classes of all keys whose first group is `low`. They are
    dealt into parts at random. All are compared with the first part, which joins most groups that
    belong together. Those still outside the main group are then compared with the other parts, in
    passes over ever more of them. Groups are joined after each pass, and only links between groups
    return. So the fewer groups are left the more pairs a pass has, and links stay in proportion to
    the classes.
    """
    wanted = stored(near.select("node").distinct().join(classes.select("node", "own", "set"), "node"), "mixed-classes")
    sets = stored(_full_sets(docs, wanted, size), "mixed-sets")
    parts = near.groupBy("low").agg(F.expr(f"count(*) div {INNER_BLOCK} + 1").alias("parts"))
    near = stored(_with_main(near.join(parts, "low").withColumn("inside", F.lit(False)), F.col("parts") == 1), "groups-to-join")

    def blocks(rows: DataFrame, part: str, name: str) -> DataFrame:
        rows = rows.withColumn(f"{name}_part", F.expr(part)).join(sets, "node")
        return rows.groupBy("low", "parts", f"{name}_part").agg(F.collect_list(F.struct("node", "component", "shingles")).alias(name))

    found, start, end = None, 0, 1
    while True:
        outer = blocks(near.where("not inside"), f"pmod(xxhash64(node, 1), outside div {OUTER_BLOCK} + 1)", "outer")
        outer = outer.select("low", "outer", F.explode(F.expr(f"sequence({start}L, least({end}L, parts) - 1)")).alias("inner_part"))
        inner = blocks(near.where(f"pmod(xxhash64(node), parts) >= {start} and pmod(xxhash64(node), parts) < {end}"), "pmod(xxhash64(node), parts)", "inner")
        work = outer.join(inner, ["low", "inner_part"]).select("outer", "inner")
        links = stored(work.repartition(F.xxhash64("outer.node", "inner.node")).mapInArrow(_compare(percent), "a long, b long"), "links-outside")
        found = links if found is None else found.unionByName(links)

        near = near.where(f"parts > {end}")
        if near.isEmpty():
            return found
        joined = connected_components(links).select(F.col("node").alias("component"), F.col("component").alias("to"))
        near = near.join(joined, "component", "left").withColumn("component", F.coalesce("to", "component"))
        near = stored(_with_main(near, F.lit(True)).where("outside > 0"), "groups-to-join")
        if near.isEmpty():
            return found
        start, end = end, GROWTH * end


def _possible(percent: int) -> str:
    """SQL: whether two classes' sizes and signatures allow a link."""
    return f"100 * least(a_n, b_n) >= {percent} * greatest(a_n, b_n) and bit_count(a_bits ^ b_bits) <= {DIFFERENT_BITS}"


def group(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of docs its id, n_shingles, component_id (the group's smallest id) and kept.

    Documents are linked if their shingles of `size` words have a similarity of `percent` or more.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").cast("binary").alias("letters"))
    described = _described(rows, size)
    classes = described.where("n > 0").groupBy("set").agg(F.min(F.struct("id", "n", "bits", "keys")).alias("c"))
    classes = stored(classes.select("set", F.col("c.id").alias("own"), "c.n", "c.bits", "c.keys", F.monotonically_increasing_id().alias("node")), "classes")
    keyed = classes.select("node", F.explode("keys").alias("key"))
    firsts = keyed.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("held")).where("held > 1").select("key", "first")
    keyed = stored(keyed.join(firsts, "key"), "shared-keys")

    facts = lambda end: classes.select(F.col("node").alias(end), F.col("n").alias(f"{end}_n"), F.col("bits").alias(f"{end}_bits"))
    partners = keyed.where("node <> first").groupBy("node", "first").agg(F.count("*").alias("keys"))
    partners = partners.groupBy("node").agg(F.max(F.struct("keys", "first")).alias("p")).select(F.col("p.first").alias("a"), F.col("node").alias("b"))
    partners = stored(partners.join(facts("a"), "a").join(facts("b"), "b").where(_possible(percent)).select("a", "b"), "first-pairs")
    links = _confirmed(partners, rows, classes, size, percent)
    labels = connected_components(links)

    marked = keyed.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = marked.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("key", "low")
    near = stored(marked.join(mixed, "key").select("low", "node", "component").distinct(), "mixed-groups")
    if not near.isEmpty():
        labels = connected_components(links.unionByName(_links_outside(near, rows, classes, size, percent)))

    members = stored(described.select("id", "set", "n"), "members").join(classes.select("set", "node"), "set", "left")
    members = members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    members = stored(members.select("id", "n", "component"), "grouped")
    smallest = members.where("component is not null").groupBy("component").agg(F.min("id").alias("smallest"))
    found = members.join(smallest, "component", "left").withColumn("component_id", F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("smallest")))
    return found.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def keep_one(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """docs (with doc_id and text) with only one document of each group."""
    own = F.struct("doc_id", F.xxhash64("text").alias("text"))
    marked = docs.withColumn("_own", own)
    kept = group(marked.select("_own", "text"), size, percent, id_column="_own").where("kept").select(F.col("_own").alias("_kept")).distinct()
    stays = marked.join(kept, marked["_own"].eqNullSafe(kept["_kept"]), "left_semi").dropDuplicates(["_own"])
    return stays.select(*(F.col(f"`{c}`") for c in docs.columns))


def document_groups(docs: DataFrame) -> DataFrame:
    """Groups of documents with a similarity of 0.8 or more on pairs of words."""
    return group(docs, size=2)
