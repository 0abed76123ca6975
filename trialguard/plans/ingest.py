"""Write-audit-publish for landed batches.

For each batch of a landed table the gate:

1. **stages** the rows in ``<table>_staging``, where readers of the published table cannot
   see them; the row-level check mask is computed in the same pass and stored beside the
   rows, so the audit never rereads the wide columns (temperature logs);
2. **audits** the staged batch from three narrow columns (batch, id, mask): a per-id
   aggregate finds repeated and failing ids, written to ``<table>_audit`` with their reasons;
3. **quarantines** the invalid rows (rows of failing ids and rows without an id) with their
   reason and batch of origin in ``<table>_quarantine``;
4. **publishes** the valid rows to ``<table>`` - the whole batch when it is clean, only its
   valid rows when it is mixed, nothing when no row is valid;
5. **logs** the batch's counts in ``<table>_gate_log``, last.

Each step replaces the batch's partition, so a rerun never duplicates rows. A batch counts as
done only once its log row exists: a run that stops at any point is resumed by gating every
batch without a log row again, which replaces whatever part of it had been written.

Batches are taken in landing order (smallest landed_at, then batch id) and gated in commit
groups: one set of Spark jobs per group, not per batch, so thousands of small daily batches
cost a handful of jobs.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialguard.operators import gate
from trialguard.operators.checks import Suite
from trialguard.plans.warehouse import BATCH, Warehouse, table_names

# Failing ids (batch, id, 8-byte mask: well under 100 bytes a key) are broadcast to the join
# with the staged rows only below this many keys, about 40 MB; above it the join is a
# sort-merge join, with Adaptive Query Execution splitting skewed keys.
BROADCAST_MAX_KEYS = 500_000


@dataclass(frozen=True)
class GateRun:
    """Where one landed table is gated and with which suite."""

    warehouse: Warehouse
    suite: Suite
    base: str

    @property
    def tables(self) -> dict[str, str]:
        return table_names(self.base)


def landing_order(landed: DataFrame) -> list[str]:
    """Batch ids ordered by their smallest landed_at, then by id (one row per batch)."""
    start = F.min("landed_at") if "landed_at" in landed.columns else F.lit(None).cast("timestamp")
    rows = (
        landed.groupBy(BATCH)
        .agg(start.alias("start"))
        .orderBy(F.col("start").asc_nulls_last(), F.col(BATCH))
        .collect()
    )
    return [r[BATCH] for r in rows]


def gated_batches(run: GateRun) -> set[str]:
    """Batches whose gate log row exists, i.e. fully gated."""
    wh = run.warehouse
    if not wh.exists(run.tables["log"]):
        return set()
    return {r[BATCH] for r in wh.read(run.tables["log"]).select(BATCH).distinct().collect()}


def stage(run: GateRun, landed: DataFrame, batch_ids: Sequence[str]) -> None:
    """Write the batches to staging, with their row-level check mask."""
    rows = landed.where(F.col(BATCH).isin(list(batch_ids)))
    run.warehouse.write_batches(gate.with_row_mask(rows, run.suite), run.tables["staging"], batch_ids=batch_ids)


def read_staged(run: GateRun, batch_ids: Sequence[str] | None = None) -> DataFrame:
    """Staged rows of the batches, without the check mask."""
    staged = run.warehouse.read(run.tables["staging"], batch_ids)
    return staged.drop(gate.MASK)


def audit(run: GateRun, batch_ids: Sequence[str]) -> None:
    """Find the failing ids of staged batches and write them with their reasons."""
    narrow = run.warehouse.read(run.tables["staging"], batch_ids).select(
        BATCH, run.suite.id_column, gate.MASK
    )
    failing = gate.failing_ids(narrow, run.suite).select(
        BATCH, run.suite.id_column, "rows", gate.MASK, gate.REASONS
    )
    run.warehouse.write_batches(failing, run.tables["audit"], batch_ids=batch_ids)


def summarise(run: GateRun, batch_ids: Sequence[str]) -> DataFrame:
    """Per-batch audit counts from staging's narrow columns and the written audit rows.

    `last_landed` is the batch's latest landing time and `publication` names this gating of it, so
    that readers can tell whether a batch was published again.
    """
    suite, wh = run.suite, run.warehouse
    ident = F.col(suite.id_column)
    rows = wh.read(run.tables["staging"], batch_ids)
    last_landed = F.max("landed_at") if "landed_at" in rows.columns else F.lit(None).cast("timestamp")
    staged = (
        rows.groupBy(BATCH)
        .agg(
            last_landed.alias("last_landed"),
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(ident.isNull()).alias("null_id_rows"),
            F.bit_or(gate.MASK).alias("row_mask"),
        )
    )
    keys = (
        wh.read(run.tables["audit"], batch_ids)
        .groupBy(BATCH)
        .agg(
            F.count(F.lit(1)).alias("failed_ids"),
            F.sum("rows").cast("long").alias("failing_rows"),
            F.bit_or(gate.MASK).alias("key_mask"),
        )
    )
    joined = staged.join(keys, BATCH, "left")
    mask = F.col("row_mask").bitwiseOR(F.coalesce(F.col("key_mask"), F.lit(0).cast("long")))
    checks_failed = F.bit_count(mask).cast("int")
    invalid = F.col("null_id_rows") + F.coalesce(F.col("failing_rows"), F.lit(0).cast("long"))
    published = F.col("total_rows") - invalid
    return joined.select(
        F.lit(suite.table).alias("table_name"),
        BATCH,
        "total_rows",
        (F.lit(len(suite.checks)) - checks_failed).alias("checks_passed"),
        checks_failed.alias("checks_failed"),
        (checks_failed == 0).alias("success"),
        F.coalesce(F.col("failed_ids"), F.lit(0).cast("long")).alias("failed_ids"),
        "null_id_rows",
        published.alias("published_count"),
        invalid.alias("quarantined_count"),
        ((invalid == 0) & (published > 0)).alias("fast_forwarded"),
        "last_landed",
        F.lit(uuid.uuid4().hex).alias("publication"),
    )


def _failing_keys(run: GateRun, batch_ids: Sequence[str]) -> DataFrame:
    failing = run.warehouse.read(run.tables["audit"], batch_ids).select(
        BATCH, run.suite.id_column, F.col(gate.MASK).alias(gate.KEY_MASK)
    )
    # The audit table was just written; its row count is a cheap metadata read and bounds
    # the size of what would be broadcast.
    if failing.count() <= BROADCAST_MAX_KEYS:
        failing = F.broadcast(failing)
    return failing


def split(run: GateRun, batch_ids: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(valid, invalid) staged rows of the batches; invalid rows carry failure_reason."""
    suite = run.suite
    ident = F.col(suite.id_column)
    staged = read_staged(run, batch_ids)
    cols = staged.columns
    failing = _failing_keys(run, batch_ids)
    keyed = staged.where(ident.isNotNull())
    valid = keyed.join(failing, [BATCH, suite.id_column], "left_anti").select(*cols)
    invalid_keyed = keyed.join(failing, [BATCH, suite.id_column], "inner").select(
        *cols, gate.reason_text(F.col(gate.KEY_MASK), suite).alias("failure_reason")
    )
    invalid_null = staged.where(ident.isNull()).select(
        *cols, F.lit(suite.null_id_reason).alias("failure_reason")
    )
    return valid, invalid_keyed.unionByName(invalid_null)


def quarantine(run: GateRun, invalid: DataFrame, batch_ids: Sequence[str] = ()) -> None:
    """Write invalid rows with their reason and batch of origin, in place of the batches' old ones."""
    rows = invalid.withColumn("_quarantined_from_branch", F.col(BATCH))
    run.warehouse.write_batches(rows, run.tables["quarantine"], batch_ids=batch_ids)


def publish(run: GateRun, valid: DataFrame, batch_ids: Sequence[str] = ()) -> None:
    """Write valid rows to the published table, in place of the batches' old ones."""
    run.warehouse.write_batches(valid, run.tables["published"], batch_ids=batch_ids)


def gate_group(run: GateRun, landed: DataFrame, batch_ids: Sequence[str]) -> None:
    """Stage, audit, quarantine, publish and log one commit group of batches."""
    stage(run, landed, batch_ids)
    audit(run, batch_ids)
    valid, invalid = split(run, batch_ids)
    quarantine(run, invalid, batch_ids)
    publish(run, valid, batch_ids)
    run.warehouse.write_batches(summarise(run, batch_ids), run.tables["log"])


def gate_table(
    run: GateRun,
    landed: DataFrame,
    batch_ids: Sequence[str] | None = None,
    batches_per_commit: int | None = None,
    resume: bool = True,
) -> DataFrame:
    """Gate the landed batches (all by default) in landing order; return the gate log.

    With ``resume`` (the default) batches already logged are skipped, so calling this again
    after a stop finishes the work without repeating it. ``batches_per_commit`` bounds how
    many batches one commit group holds (all pending batches by default). Rows without a batch
    id form a batch of their own, whose id is empty text.
    """
    wh = run.warehouse
    landed = landed.withColumn(BATCH, F.coalesce(BATCH, F.lit("")))
    wh.ensure(run.tables["published"], landed.schema)
    order = landing_order(landed)
    if batch_ids is not None:
        wanted = set(batch_ids)
        order = [b for b in order if b in wanted]
    done = gated_batches(run) if resume else set()
    pending = [b for b in order if b not in done]
    step = batches_per_commit or max(len(pending), 1)
    for i in range(0, len(pending), step):
        gate_group(run, landed, pending[i : i + step])
    return wh.read(run.tables["log"]) if wh.exists(run.tables["log"]) else None


def table_counts(run: GateRun, landed: DataFrame) -> DataFrame:
    """Per landed batch: rows the published and quarantine tables hold from it."""
    wh = run.warehouse
    batches = landed.select(BATCH).distinct()

    def counted(table: str, name: str) -> DataFrame:
        if not wh.exists(table):
            return batches.select(BATCH, F.lit(0).cast("long").alias(name)).limit(0)
        return wh.read(table).groupBy(BATCH).agg(F.count(F.lit(1)).alias(name))

    pub = counted(run.tables["published"], "published_count")
    qua = counted(run.tables["quarantine"], "quarantined_count")
    return batches.join(pub, BATCH, "left").join(qua, BATCH, "left").select(
        BATCH,
        F.coalesce("published_count", F.lit(0).cast("long")).alias("published_count"),
        F.coalesce("quarantined_count", F.lit(0).cast("long")).alias("quarantined_count"),
    )
