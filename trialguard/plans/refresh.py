"""Keeping the gold tables current without recomputing them: each refresh applies the rules only to
batches that were published since the last one.

The gate log names every gating of a batch. A refresh log per table notes which gating a batch's gold
rows come from, so a batch is due when the two differ: when it is new, or was published again. Its gold
rows are then replaced as a whole, which also removes those of rows that it no longer holds. The note is
written last, so a refresh that stops halfway is repeated for the batches it hadn't noted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialguard.config import RuleConfig
from trialguard.functions.time import utc_date
from trialguard.operators.checks import suite_for
from trialguard.plans import gold
from trialguard.plans.ingest import GateRun, gate_table, landing_order
from trialguard.plans.warehouse import BATCH, Warehouse, table_names

#: What makes a gold row a flagged one; a null verdict is none.
FLAGGED = {"shipments": "is_breach", "dosing_events": "is_deviation", "sites": "status in ('AT_RISK', 'MISSED')"}


def _log_name(table: str) -> str:
    return f"{table}_refresh_log"


def due_batches(wh: Warehouse, table: str) -> DataFrame:
    """Gate log rows of batches gated since their gold rows were last computed."""
    gated = wh.read(table_names(table)["log"])
    if not wh.exists(_log_name(table)):
        return gated
    return gated.join(wh.read(_log_name(table)).select(BATCH, "publication"), [BATCH, "publication"], "left_anti")


def refresh_published(wh: Warehouse, table: str, config: RuleConfig, on: dt.date | None = None) -> list[str]:
    """Recompute the gold rows of due batches and note them; returns their ids.

    `on` is the refresh's date; without it, each batch is noted with the day on which it landed.
    """
    date = F.lit(on).cast("date") if on else utc_date(F.col("last_landed"))
    due = due_batches(wh, table).select(BATCH, "publication", date.alias("refresh_date"))
    rows = due.collect()  # one for each batch
    if not rows:
        return []
    batch_ids = [r[BATCH] for r in rows]
    gold.refresh(wh, table, config, batch_ids)
    counts = wh.read(gold.RULES[table][0], batch_ids).groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("gold_rows"), F.count_if(F.expr(FLAGGED[table])).alias("flagged_rows")
    )
    noted = wh.spark.createDataFrame(rows, due.schema).join(counts, BATCH, "left").na.fill(0, ["gold_rows", "flagged_rows"])
    wh.write_batches(noted, _log_name(table))
    return batch_ids


def refresh_log(wh: Warehouse) -> DataFrame:
    """(table_name, batch_id, refresh_date, gold_rows, flagged_rows) of every batch with gold rows."""
    parts = [
        wh.read(_log_name(table)).select(F.lit(table).alias("table_name"), BATCH, "refresh_date", "gold_rows", "flagged_rows")
        for table in gold.RULES
        if wh.exists(_log_name(table))
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.where("gold_rows > 0")


def gate_and_refresh(wh: Warehouse, table: str, landed: DataFrame, config: RuleConfig, goes: int = 1) -> None:
    """Gate a table's pending batches in landing order and refresh its gold rows after each go.

    However many goes the landing days are shared out over, the tables and the log end up the same.
    """
    run = GateRun(wh, suite_for(table), table)
    order = landing_order(landed.withColumn(BATCH, F.coalesce(BATCH, F.lit(""))))
    size = -(-len(order) // goes)
    for first in range(0, len(order), size or 1):
        gate_table(run, landed, order[first : first + size])
        refresh_published(wh, table, config)
