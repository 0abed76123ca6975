"""Daily entry point: gate the day's batches of the three landed tables, then refresh the
gold rule tables from what was published.

The three tables are independent: if one fails, the other tables go on, and the run then ends
with an error that names the failed ones. Batches without a gate log row weren't finished;
running the day again replaces whatever part of them was written. Thresholds and ``as_of`` come from :class:`RuleConfig`.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialguard.config import RuleConfig
from trialguard.operators.checks import suite_for
from trialguard.plans import gold
from trialguard.plans.ingest import GateRun, gate_table
from trialguard.plans.warehouse import BATCH, Warehouse

log = logging.getLogger(__name__)

TABLES = ("shipments", "sites", "dosing_events")

OUTCOME = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField(BATCH, T.StringType()),
        T.StructField("published_count", T.LongType()),
        T.StructField("quarantined_count", T.LongType()),
        T.StructField("gold_rows", T.LongType()),
    ]
)


def landing_day(batch_id) -> F.Column:
    """The YYYYMMDD landing day a batch id names (``<table>-YYYYMMDD[-...]``)."""
    return F.regexp_extract(batch_id, r"-(\d{8})(?:-|$)", 1)


def batches_of_days(landed: DataFrame, days: Iterable[str] | None) -> list[str] | None:
    if days is None:
        return None
    wanted = list(days)
    rows = landed.where(landing_day(F.col(BATCH)).isin(wanted)).select(BATCH).distinct().collect()
    return [r[BATCH] for r in rows]


def run_daily(
    spark: SparkSession,
    landed: Mapping[str, DataFrame],
    warehouse: Warehouse,
    config: RuleConfig,
    days: Iterable[str] | None = None,
) -> DataFrame:
    """Gate and publish the given landing days (all by default), then refresh gold.

    Returns one row per (table, batch) gated in this run: published and quarantined
    counts and the gold rows written from the batch. Raises an ExceptionGroup, after all tables
    were tried, if any failed.
    """
    days = list(days) if days is not None else None
    outcomes: list[DataFrame] = []
    failures: dict[str, Exception] = {}
    for table in TABLES:
        run = GateRun(warehouse, suite_for(table), table)
        try:
            batch_ids = batches_of_days(landed[table], days)
            gate_log = gate_table(run, landed[table], batch_ids, resume=False)
            if gate_log is None:
                continue
            if batch_ids is not None:
                gate_log = gate_log.where(F.col(BATCH).isin(batch_ids))
            gold_counts = gold.refresh(warehouse, table, config, batch_ids)
            outcomes.append(
                gate_log.join(gold_counts, BATCH, "left").select(
                    F.lit(table).alias("table_name"),
                    BATCH,
                    "published_count",
                    "quarantined_count",
                    F.coalesce(F.col("gold_rows"), F.lit(0).cast("long")).alias("gold_rows"),
                )
            )
        except Exception as error:
            log.exception("%s failed; the other tables go on", table)
            failures[table] = error
    if failures:
        raise ExceptionGroup(f"failed tables: {', '.join(failures)}", list(failures.values()))
    if not outcomes:
        return spark.createDataFrame([], OUTCOME)
    result = outcomes[0]
    for o in outcomes[1:]:
        result = result.unionByName(o)
    return result
