"""Evidence run: generate labelled tables, export them as extracts with label sidecars,
ingest the extracts, gate and publish them, apply the rules and score the verdicts against
the injected labels.

Every step reads what the step before wrote, as a real landing would: the generated rows
reach the rules only through the CSV extracts, and the labels only through the sidecars.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialguard.config import RuleConfig
from trialguard.operators import scoring
from trialguard.operators.checks import suite_for
from trialguard.plans import gold
from trialguard.plans.ingest import GateRun, gate_table
from trialguard.plans.warehouse import Warehouse
from trialguard.schemas import DOSING_EVENTS, SITES
from trialguard.sources import extracts, sidecars
from trialguard.synth import generators


@dataclass(frozen=True)
class DatasetSize:
    sites: int
    shipments: int
    dosing_events: int


def _flat_fields(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if f.name not in ("batch_id", "landed_at")]


def generate_dataset(
    spark: SparkSession,
    wh: Warehouse,
    size: DatasetSize,
    countries: DataFrame,
    seed: int = 42,
    as_of: dt.date = dt.date(2026, 6, 30),
) -> dict[str, str]:
    """Generate the three tables, write CSV extracts and label sidecars; return their paths."""
    sites = generators.synth_sites(spark, size.sites, countries, seed=seed, as_of=as_of)
    sites_path = wh.path("generated_sites")
    sites.write.mode("overwrite").parquet(sites_path)
    sites = spark.read.parquet(sites_path)
    sites_landed = sites.withColumn("landed_at", F.lit(None).cast("timestamp")).withColumn(
        "batch_id", F.lit("sites-generated")
    )
    shipments = generators.synth_shipments(spark, sites_landed, size.shipments, seed=seed, as_of=as_of)
    doses = generators.synth_dosing_events(spark, sites_landed, size.dosing_events, seed=seed, as_of=as_of)

    paths = {
        "sites": wh.path("extract_sites"),
        "shipments": wh.path("extract_shipments"),
        "dosing_events": wh.path("extract_dosing_events"),
        "labels": wh.path("label_sidecars"),
    }
    for name, df, schema in (("sites", sites, SITES), ("dosing_events", doses, DOSING_EVENTS)):
        df.select(*_flat_fields(schema)).write.mode("overwrite").option("header", True).option(
            "escape", '"'
        ).csv(paths[name])
    landed_columns = [c for c in shipments.columns if c not in ("cold_chain_breach", "data_defect")]
    extracts.write_extract(shipments.select(*landed_columns), paths["shipments"])
    labels = (
        sites.select(F.col("site_id").alias("record_id"), F.lit("site").alias("entity"),
                     F.col("at_risk").alias("anomaly"), "data_defect")
        .unionByName(shipments.select(F.col("shipment_id").alias("record_id"), F.lit("shipment").alias("entity"),
                                      F.col("cold_chain_breach").alias("anomaly"), "data_defect"))
        .unionByName(doses.select(F.col("event_id").alias("record_id"), F.lit("dosing_event").alias("entity"),
                                  F.col("deviation").alias("anomaly"), "data_defect"))
    )
    sidecars.write_sidecars(labels, paths["labels"])
    return paths


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Ground-truth rows (record_id, entity, anomaly, data_defect) from the sidecars."""
    long = sidecars.read_sidecars(spark, path)
    return long.groupBy("entity", "record_id").agg(
        F.max(F.when(F.col("label") != "data_defect", F.col("value"))).alias("anomaly"),
        F.max(F.when(F.col("label") == "data_defect", F.col("value"))).alias("data_defect"),
    )


def ingest_extracts(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Typed landed tables from the CSV extracts, one batch per table."""

    def flat(name: str, schema: T.StructType) -> DataFrame:
        fields = T.StructType([f for f in schema.fields if f.name not in ("batch_id", "landed_at")])
        df = spark.read.schema(fields).option("header", True).option("escape", '"').csv(paths[name])
        return df.withColumn("batch_id", F.lit(f"{name}-generated")).withColumn(
            "landed_at", F.lit(None).cast("timestamp")
        )

    ship_cols = [f.name for f in T.StructType(extracts.SHIPMENT_FIELDS).fields]
    text = extracts.read_extract_text(spark, paths["shipments"], ship_cols)
    shipments = extracts.type_shipment_lines(text, keep=()).withColumn(
        "batch_id", F.lit("shipments-generated")
    ).withColumn("landed_at", F.lit(None).cast("timestamp"))
    return {"sites": flat("sites", SITES), "shipments": shipments, "dosing_events": flat("dosing_events", DOSING_EVENTS)}


def evaluate(spark: SparkSession, wh: Warehouse, paths: dict[str, str], config: RuleConfig) -> DataFrame:
    """Gate and publish the extracts, apply the rules, score against the sidecar labels."""
    landed = ingest_extracts(spark, paths)
    for table, df in landed.items():
        gate_table(GateRun(wh, suite_for(table), table), df)
        gold.refresh(wh, table, config)
    predicted = scoring.predictions(
        wh.read(gold.COLD_CHAIN), wh.read(gold.DOSING), wh.read(gold.ENROLLMENT)
    )
    labels = read_labels(spark, paths["labels"])
    injected = labels.groupBy("entity").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("anomaly").alias("injected_anomalies")
    )
    return injected.join(scoring.confusion(predicted, labels), "entity", "left")
