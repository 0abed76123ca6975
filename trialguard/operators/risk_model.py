"""Breach risk model: which carriers, lanes, temperature profiles and transit times predict a
cold-chain breach.

A logistic regression (Spark ML) is trained on labelled published shipments and scores
shipments it has not seen. Training and scoring are distributed Spark ML stages; the split
between them is a hash of the shipment id, so it is repeatable and the same id never lands
on both sides. Categorical features are one-hot encoded with unseen values kept in an extra
bucket; lanes (depot to site) are many, so they are hashed into a fixed number of buckets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialguard.functions.keys import normalise_key
from trialguard.functions.rows import FINGERPRINT, drop_repeats
from trialguard.functions.time import hours_between
from trialguard.operators.reports import profile_text

LANE_BUCKETS = 1 << 12


def features(shipments: DataFrame) -> DataFrame:
    """Model inputs per shipment: carrier, lane, profile and transit hours.

    A row fingerprint column, when present, is carried along so that exact repeats can be
    dropped from these narrow rows instead of from the rows with their logs.
    """
    carried = [FINGERPRINT] if FINGERPRINT in shipments.columns else []
    return shipments.select(
        *carried,
        "shipment_id",
        "batch_id",
        F.coalesce(F.col("carrier"), F.lit("unknown")).alias("carrier"),
        F.concat_ws(">", F.coalesce("origin_site", F.lit("?")), F.coalesce("destination_site", F.lit("?"))).alias(
            "lane"
        ),
        F.coalesce(profile_text(F.col("required_temp_range")), F.lit("none")).alias("profile"),
        F.coalesce(hours_between(F.col("ship_timestamp"), F.col("actual_arrival")), F.lit(0.0)).alias(
            "transit_hours"
        ),
    )


def labelled(shipments: DataFrame, ground_truth: DataFrame) -> DataFrame:
    labels = ground_truth.where(F.col("entity") == "shipment").select(
        F.col("record_id").alias("shipment_id"), F.col("anomaly").cast("double").alias("label")
    )
    rows = features(shipments)
    if FINGERPRINT in rows.columns:
        rows = drop_repeats(rows)
    return rows.join(labels, "shipment_id")


def holdout(df: DataFrame, share: float = 0.25, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """(train, test) split on a hash of the shipment id."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("shipment_id")), F.lit(10_000))
    test = bucket < int(share * 10_000)
    return df.where(~test), df.where(test)


def pipeline(categories: tuple[str, ...] = ("carrier", "profile"), penalty: float = 0.01) -> Pipeline:
    """Logistic regression on one-hot `categories`, the hashed lane and the transit hours."""
    indexed, encoded = [f"{c}_ix" for c in categories], [f"{c}_vec" for c in categories]
    index = StringIndexer(inputCols=list(categories), outputCols=indexed, handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep")
    lane = FeatureHasher(inputCols=["lane"], outputCol="lane_vec", numFeatures=LANE_BUCKETS)
    assemble = VectorAssembler(
        inputCols=[*encoded, "lane_vec", "transit_hours"], outputCol="features"
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=penalty)
    return Pipeline(stages=[index, onehot, lane, assemble, model])


def train(labelled_rows: DataFrame) -> PipelineModel:
    return pipeline().fit(labelled_rows)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """shipment_id, batch_id, carrier, lane, profile, transit_hours, breach_probability,
    predicted_breach (probability at least 0.5) and the label when present."""
    scored = model.transform(rows)
    keep = [c for c in ("label",) if c in rows.columns]
    return scored.select(
        "shipment_id",
        "batch_id",
        "carrier",
        "lane",
        "profile",
        "transit_hours",
        vector_to_array("probability")[1].alias("breach_probability"),
        (F.col("prediction") == 1.0).alias("predicted_breach"),
        *keep,
    )


def held_out_auc(scored: DataFrame) -> float:
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="breach_probability", labelCol="label", metricName="areaUnderROC"
    )
    return evaluator.evaluate(scored.withColumn("label", F.col("label").cast("double")))


# -- checking a model against inspections -----------------------------------------------------

#: What breach rates are compared by.
COMPARED = ("carrier", "lane", "profile", "transit_band")


def inspected(assessed: DataFrame) -> DataFrame:
    """Inspected shipments: the values that rates are compared by, null where a part is missing, the
    ship time and the finding as `label`."""
    hours = hours_between(F.col("ship_timestamp"), F.col("expected_arrival"))
    band = F.when(hours < 48, "<48").when(hours < 72, "48-72").when(hours < 96, "72-96").when(hours.isNotNull(), ">=96")
    return assessed.where("breached is not null and ship_timestamp is not null").select(
        "shipment_id", "ship_timestamp", "carrier",
        F.concat("origin_site", F.lit(">"), "destination_site").alias("lane"),
        profile_text(F.col("required_temp_range")).alias("profile"),
        band.alias("transit_band"),
        hours.alias("transit_hours"),
        F.col("breached").cast("double").alias("label"),
    )


def _model_inputs(rows: DataFrame) -> DataFrame:
    """The rows with what the model learns from: missing values stand for themselves, and carriers
    that differ in case or outer spaces only are one."""
    filled = {c: F.coalesce(F.col(c), F.lit("missing")) for c in COMPARED[1:]}
    carrier = F.coalesce(normalise_key(F.col("carrier")), F.lit("missing"))
    stored = F.struct(*COMPARED).alias("stored")
    return rows.select("label", stored, carrier.alias("carrier"), *(c.alias(n) for n, c in filled.items()), F.coalesce("transit_hours", F.lit(72.0)).alias("transit_hours"))


def held_out_rates(assessed: DataFrame, trained_before: dt.datetime) -> DataFrame:
    """Predicted and found breach rates of later shipments, by carrier, lane, profile and transit time.

    The model learns from inspected shipments that left before `trained_before` (UTC) and predicts all
    others. One row per feature and value; the rows of each feature cover all predicted shipments.
    """
    rows = inspected(assessed)
    earlier = F.unix_micros("ship_timestamp") < int(trained_before.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    model = pipeline(("carrier", "profile", "transit_band"), penalty=0.001).fit(_model_inputs(rows.where(earlier)))
    scored = model.transform(_model_inputs(rows.where(~earlier)))
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("feature"), F.col(f"stored.{c}").alias("value")) for c in COMPARED)))
    listed = scored.select("label", vector_to_array("probability")[1].alias("chance"), values.alias("v"))
    return listed.groupBy("v.feature", "v.value").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("label").cast("long").alias("breaches"),
        F.avg("label").alias("labelled_rate"),
        F.avg("chance").alias("predicted_rate"),
    )
