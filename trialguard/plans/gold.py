"""Gold rule tables: the three business rules applied to published rows.

Gold rows keep the dimensions reports group by (trial, sites, carrier, times, profile) next
to the verdict, so reporting never has to join back to the wide published rows. Gold tables
are partitioned by batch like the published tables they derive from, and refreshing a batch
replaces exactly its gold rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialguard.config import RuleConfig
from trialguard.operators import cold_chain, dosing, enrollment
from trialguard.plans.warehouse import BATCH, Warehouse

COLD_CHAIN = "gold_cold_chain"
DOSING = "gold_dosing_deviation"
ENROLLMENT = "gold_enrollment_risk"

SHIPMENT_DIMENSIONS = [
    "shipment_id",
    "trial_id",
    "origin_site",
    "destination_site",
    "carrier",
    "ship_timestamp",
    "expected_arrival",
    "actual_arrival",
    "required_temp_range",
    "landed_at",
    BATCH,
]


def cold_chain_rows(published: DataFrame, config: RuleConfig) -> DataFrame:
    """Published shipments (without their logs) with the cold-chain verdict."""
    judged = cold_chain.apply_cold_chain(published, config.breach_minutes)
    return judged.select(*SHIPMENT_DIMENSIONS, *cold_chain.VERDICT_COLUMNS)


def dosing_rows(published: DataFrame, config: RuleConfig) -> DataFrame:
    """Published dosing events with the dosing-window verdict."""
    return dosing.apply_dosing(published, config.window_days)


def enrollment_rows(published: DataFrame, config: RuleConfig) -> DataFrame:
    """Published site records with the enrollment verdict."""
    return enrollment.apply_enrollment(published, config.as_of)


RULES = {
    "shipments": (COLD_CHAIN, cold_chain_rows),
    "dosing_events": (DOSING, dosing_rows),
    "sites": (ENROLLMENT, enrollment_rows),
}


def refresh(
    wh: Warehouse, table: str, config: RuleConfig, batch_ids: Sequence[str] | None = None
) -> DataFrame:
    """Recompute the gold rows of the given published batches; return (batch_id, gold_rows).

    A batch that publishes nothing any more loses the gold rows of earlier runs.
    """
    gold_table, rule = RULES[table]
    published = wh.read(table, batch_ids)
    wh.write_batches(rule(published, config), gold_table, batch_ids=batch_ids or ())
    return (
        wh.read(gold_table, batch_ids).groupBy(BATCH).agg(F.count(F.lit(1)).alias("gold_rows"))
    )


def verdict_counts(wh: Warehouse) -> DataFrame:
    """(rule, outcome, row_count) over the three gold tables; outcome is the severity or
    status, null for a null verdict."""
    parts = [
        wh.read(COLD_CHAIN).select(F.lit("cold_chain").alias("rule"), F.col("severity").alias("outcome")),
        wh.read(DOSING).select(F.lit("dosing_deviation").alias("rule"), F.col("severity").alias("outcome")),
        wh.read(ENROLLMENT).select(F.lit("enrollment_risk").alias("rule"), F.col("status").alias("outcome")),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.groupBy("rule", "outcome").agg(F.count(F.lit(1)).alias("row_count"))
