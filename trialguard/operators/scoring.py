"""Scoring the rules against injected labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENTITY_KEYS = {"shipment": "shipment_id", "dosing_event": "event_id", "site": "site_id"}


def label_totals(labels: DataFrame) -> DataFrame:
    """Per entity: records, anomalies, defects and records with both."""
    return labels.groupBy("entity").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("anomaly")).alias("anomalies"),
        F.count_if(F.col("data_defect")).alias("defects"),
        F.count_if(F.col("anomaly") & F.col("data_defect")).alias("both"),
    )


def predictions(gold_cc: DataFrame, gold_dose: DataFrame, gold_sites: DataFrame) -> DataFrame:
    """(entity, record_id, predicted): a record is predicted when any of its gold rows
    flags it; null verdicts count as false."""
    parts = [
        gold_cc.select(
            F.lit("shipment").alias("entity"),
            F.col("shipment_id").alias("record_id"),
            F.coalesce(F.col("is_breach"), F.lit(False)).alias("p"),
        ),
        gold_dose.select(
            F.lit("dosing_event").alias("entity"),
            F.col("event_id").alias("record_id"),
            F.coalesce(F.col("is_deviation"), F.lit(False)).alias("p"),
        ),
        gold_sites.select(
            F.lit("site").alias("entity"),
            F.col("site_id").alias("record_id"),
            F.coalesce(F.col("status").isin("AT_RISK", "MISSED"), F.lit(False)).alias("p"),
        ),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.groupBy("entity", "record_id").agg(F.bool_or("p").alias("predicted"))


def confusion(predicted: DataFrame, labels: DataFrame) -> DataFrame:
    """Per entity: scored records, tp, fp, fn, tn, recall and precision (null on a zero
    divisor). Only records with a prediction are scored."""
    joined = predicted.join(
        labels.select("entity", "record_id", "anomaly"), ["entity", "record_id"], "inner"
    )
    p, a = F.col("predicted"), F.col("anomaly")
    agg = joined.groupBy("entity").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(p & a).alias("tp"),
        F.count_if(p & ~a).alias("fp"),
        F.count_if(~p & a).alias("fn"),
        F.count_if(~p & ~a).alias("tn"),
    )
    return agg.select(
        "entity",
        "scored",
        "tp",
        "fp",
        "fn",
        "tn",
        F.when((F.col("tp") + F.col("fn")) != 0, F.col("tp") / (F.col("tp") + F.col("fn"))).alias("recall"),
        F.when((F.col("tp") + F.col("fp")) != 0, F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
    )
