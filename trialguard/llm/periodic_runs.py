"""Finding stretches of a text that repeat with a fixed period, by Baier's grouping of suffixes.

Words are the letters here. The first phase of Baier's suffix sorting groups a text's places by the
longest Lyndon word that begins there, from the greatest group down; a word is Lyndon if it is
smaller than all of its own suffixes. When a group's turn comes, the distance from each of its places
to the next one that is still waiting is the length of that Lyndon word, so the phase gives the Lyndon
array without sorting any suffix to its end. It is run twice, for an order of the words and for the
reverse of it.

Every run (a maximal stretch with a smallest period, at least two periods long) has a Lyndon word as
long as its period that one of the two arrays names. So each named word that is followed by its own
first letter again is extended to both sides as far as the text agrees with itself at that distance,
and what reaches two periods is a run. All of this takes linear time but for the extensions.

Each text is worked on where it is read; there is no shuffle. A null text has no words and no runs.
Repeated rows are kept and treated alike. Columns of the input named like a result are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Words that a run must have at least, whatever its period.
LEAST_WORDS = 12
#: Bytes of collapsed text in an Arrow batch, about.
BATCH_BYTES = 8 << 20

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def lyndon_lengths(places: Sequence[list[int]], n: int) -> list[int]:
    """The length of the longest Lyndon word that begins at each of n places.

    places lists where each letter occurs, the smallest letter first.
    """
    lengths = [1] * n
    after, before = list(range(1, n + 2)), list(range(-1, n))  # the neighbours among waiting places
    # Group 0 lies below all others and stands for the text's edge, which before[0] = -1 names.
    members, size = [[], *places], [1, *map(len, places)]
    lower, higher = list(range(-1, len(places))), list(range(1, len(places) + 2))
    group = [0] * (n + 1)
    for number, some in enumerate(places, 1):
        for i in some:
            group[i] = number

    def split_off(some: list[int], old: int) -> None:
        """Give places that went on to a greater word a group of their own, right above their old one."""
        new = len(size)
        for i in some:
            group[i] = new
        size[old] -= len(some)
        size.append(len(some))
        members.append(some)
        lower[higher[old]] = new
        higher.append(higher[old])
        lower.append(old)
        higher[old] = new

    now = len(places)
    while now:
        waiting = [i for i in members[now] if group[i] == now] if size[now] != len(members[now]) else members[now]
        if len(waiting) == 1:
            i = waiting[0]
            left, right = before[i], after[i]
            lengths[i] = right - i
            after[left], before[right] = right, left
            if size[group[left]] > 1:
                split_off([left], group[left])
        elif waiting:
            # Neighbours in one group leave the same place to their left, which takes in all of them.
            taken: dict[int, int] = {}
            for i in waiting:
                left, right = before[i], after[i]
                lengths[i] = right - i
                after[left], before[right] = right, left
                taken[left] = taken.get(left, 0) + 1
            taken.pop(-1, None)
            parts: dict[tuple[int, int], list[int]] = {}
            for left, times in taken.items():
                if size[group[left]] > 1:
                    parts.setdefault((-times, group[left]), []).append(left)
            for times, old in sorted(parts):  # more repeats make a greater word, so they go first
                if size[old] > len(parts[times, old]):
                    split_off(parts[times, old], old)
        now = lower[now]
    return lengths


def find_runs(words: Sequence, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least `least` words, in that order."""
    number: dict = {}
    letters = [number.setdefault(word, len(number)) for word in words]
    places: list[list[int]] = [[] for _ in number]
    for i, letter in enumerate(letters):
        places[letter].append(i)
    n = len(letters)
    letters.append(-1)
    found = set()
    for order in (places, places[::-1]):
        agreed: dict[int, int] = {}  # up to where places were compared with those a period later
        for i, period in enumerate(lyndon_lengths(order, n)):
            if letters[i] == letters[i + period] and i >= agreed.get(period, 0):
                start, end = i, i + 1
                while start and letters[start - 1] == letters[start - 1 + period]:
                    start -= 1
                while letters[end] == letters[end + period]:
                    end += 1
                agreed[period] = end
                if end - start >= max(period, least - period):
                    found.add((start, end - start + period, period))
    return sorted(found)


def collapse(words: Sequence[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, of each run only its first period."""
    if not runs:
        return b" ".join(words)
    kept = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        kept[start + period : start + length] = bytes(length - period)
    return b" ".join(compress(words, kept))


def with_runs(docs: DataFrame, text_column: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """docs with `runs` and `collapsed` in place of the text.

    Words are what white space (ASCII) separates, numbered from 0. `runs` lists start, length and
    period in words, ordered by start and period. `collapsed` holds the words, joined by one space,
    without those that a run repeats; it is empty for a text without words.
    """
    others = [c for c in docs.columns if c not in (text_column, "runs", "collapsed")]
    rows = docs.select(*(F.col(f"`{c}`") for c in others), F.col(f"`{text_column}`").cast("string").alias("_text"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in RUN.names]))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, runs, texts, held = 0, [], [], 0
            for done, text in enumerate(batch.column(batch.num_columns - 1), 1):
                words = (text.as_py() or "").encode().split()
                found = find_runs(words, least)
                runs.append([dict(zip(RUN.names, run)) for run in found])
                texts.append(collapse(words, found))
                held += len(texts[-1])
                if held >= BATCH_BYTES or done == batch.num_rows:
                    carried = [c.slice(first, done - first) for c in batch.columns[:-1]]
                    columns = [*carried, pa.array(runs, run_type), pa.array(texts, pa.binary()).cast(pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, schema.names)
                    first, runs, texts, held = done, [], [], 0

    return rows.mapInArrow(work, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document its runs, the longest of them, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one of the smallest period. Documents without a
    run have nulls for it.
    """
    found = with_runs(docs.select("doc_id", "text"))
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start as s, -r.period as p, r.start, r.period)))")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("_longest.start").alias("start"),
        F.col("_longest.length").alias("length"),
        F.col("_longest.period").alias("period"),
        F.expr("1000 * _longest.length div _longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
