"""Longest runs of true rows per key, from run summaries that can be combined.

Rows are range-partitioned on key and order, so one key's rows may lie in many partitions. Each
partition sums up every key in it: how many rows, the run that the key starts with, the run that it
ends with, and its longest run. Only these summaries, at most one per key and partition, are then
grouped by key and combined in order, so no task ever holds all rows of a key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands for a null place while runs are combined.
NOWHERE = -(2**63)
SUMMARY = ("rows", "trues", "lead", "tail", "tail_at", "best", "best_at")


def summaries(keys: np.ndarray, flags: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
    """Run summaries of ordered rows, one for each stretch of equal keys; `first` is its first row.

    A run's place is that of its first row; among equally long runs the earliest is the best.
    """
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    key_of = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(keys)]))
    opens = np.r_[True, (flags[1:] != flags[:-1]) | (key_of[1:] != key_of[:-1])]
    start = np.flatnonzero(opens)
    length = np.diff(np.r_[start, len(keys)]) * flags[start]
    runs = np.flatnonzero(np.r_[True, np.diff(key_of[start]) != 0])  # each key's first run
    last = np.r_[runs[1:], len(start)] - 1
    most = np.maximum.reduceat(length, runs)
    is_best = np.flatnonzero(length == most[key_of[start]])
    best = is_best[np.unique(key_of[start][is_best], return_index=True)[1]]
    return {
        "first": first,
        "rows": np.diff(np.r_[first, len(keys)]),
        "trues": np.add.reduceat(flags.astype(np.int64), first),
        "lead": length[runs],
        "tail": length[last],
        "tail_at": at[start[last]],
        "best": most,
        "best_at": at[start[best]],
    }


def joined(a: dict[str, int], b: dict[str, int], b_at: int) -> dict[str, int]:
    """The summary of a's rows followed by b's; b_at is the place of b's first row."""
    across, across_at = a["tail"] + b["lead"], a["tail_at"] if a["tail"] else b_at
    best, best_at = max((a["best"], a["best_at"]), (across, across_at), (b["best"], b["best_at"]), key=lambda run: run[0])
    tail, tail_at = (across, across_at) if b["lead"] == b["rows"] else (b["tail"], b["tail_at"])
    lead = a["lead"] + (b["lead"] if a["lead"] == a["rows"] else 0)
    return {"rows": a["rows"] + b["rows"], "trues": a["trues"] + b["trues"], "lead": lead, "tail": tail, "tail_at": tail_at, "best": best, "best_at": best_at}


def _summed_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One summary per key of a sorted partition; a key that may go on in the next batch is held back."""
    held: tuple[str, int, dict[str, int]] | None = None  # key, place of its first row, summary

    def batch(rows: list[tuple[str, int, dict[str, int]]]) -> pa.RecordBatch:
        columns = {"key": pa.array([k for k, _, _ in rows], pa.string()), "first_at": pa.array([at for _, at, _ in rows], pa.int64())}
        return pa.RecordBatch.from_pydict(columns | {c: pa.array([s[c] for _, _, s in rows], pa.int64()) for c in SUMMARY})

    for rows in batches:
        if not rows.num_rows:
            continue
        keys, flags, at = (rows.column(n).to_numpy(zero_copy_only=False) for n in range(3))
        found = summaries(keys, flags.astype(bool), at)
        first = found.pop("first")
        names = list(found)
        out = [(keys[n], int(at[n]), dict(zip(names, map(int, s)))) for n, s in zip(first, zip(*found.values()))]
        if held and held[0] == out[0][0]:
            out[0] = (held[0], held[1], joined(held[2], out[0][2], out[0][1]))
        elif held:
            out.insert(0, held)
        held = out.pop()
        if out:
            yield batch(out)
    if held:
        yield batch([held])


def _then(run: Column, part: Column) -> Column:
    """The state of a key's combined runs after one more summary, as `joined` has it."""
    across = run["tail"] + part["lead"]
    across_at = F.when(run["tail"] > 0, run["tail_at"]).otherwise(part["first_at"])
    whole = part["lead"] == part["rows"]
    longer = F.greatest(across, part["best"]) > run["best"]
    return F.struct(
        F.when(whole, across).otherwise(part["tail"]).alias("tail"),
        F.when(whole, across_at).otherwise(part["tail_at"]).alias("tail_at"),
        F.greatest(run["best"], across, part["best"]).alias("best"),
        F.when(~longer, run["best_at"]).when(across >= part["best"], across_at).otherwise(part["best_at"]).alias("best_at"),
    )


def longest_runs(rows: DataFrame, key: str, order: list[str], flag: str, place: Column) -> DataFrame:
    """Per key: rows, trues, longest (0 if none is true) and longest_at, the place of its first row.

    order must order a key's rows without ties, and flag must not be null. place is a long that tells where a
    row lies. Rows without a key are left out. Of equally long runs the earliest counts.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.where(F.col(key).isNotNull()).repartitionByRange(partitions, key, *order).sortWithinPartitions(key, *order)
    # A partition's number tells the order of a key's summaries, as ranges follow the order of the rows.
    fields = ", ".join(f"{c} long" for c in ("first_at", *SUMMARY))
    parts = ranged.select(F.col(key).cast("string"), flag, F.coalesce(place.cast("long"), F.lit(NOWHERE))).mapInArrow(_summed_up, f"key string, {fields}")
    part = F.struct(F.spark_partition_id().alias("part"), "first_at", "rows", "lead", "tail", "tail_at", "best", "best_at")
    grouped = parts.withColumn("summary", part).groupBy("key").agg(F.sum("rows").alias("rows"), F.sum("trues").alias("trues"), F.sort_array(F.collect_list("summary")).alias("parts"))
    none = F.struct(*(F.lit(0).cast("long").alias(c) for c in ("tail", "tail_at", "best", "best_at")))
    best = F.aggregate("parts", none, _then)
    return grouped.select(F.col("key").alias(key), "rows", "trues", best.alias("run")).select(
        key, "rows", "trues", F.col("run.best").alias("longest"), F.when((F.col("run.best") > 0) & (F.col("run.best_at") != NOWHERE), F.col("run.best_at")).alias("longest_at")
    )
