"""Label sidecars: the injected labels of each record, kept apart from every extract.

Each entity gets its own sidecar folder of JSON Lines, one object per record keyed by its
id: ``{"record_id": ..., "labels": {"<anomaly label>": bool, "data_defect": bool}}``. JSON
Lines rather than one object per entity keeps the write parallel at any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The name the anomaly label carries for each entity.
ANOMALY_LABEL = {
    "shipment": "cold_chain_breach",
    "dosing_event": "deviation",
    "site": "at_risk",
}

_SIDECAR = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("labels", T.MapType(T.StringType(), T.BooleanType())),
        T.StructField("entity", T.StringType()),
    ]
)


def anomaly_label(entity) -> F.Column:
    expr = F.lit(None).cast("string")
    for name, label in ANOMALY_LABEL.items():
        expr = F.when(entity == name, F.lit(label)).otherwise(expr)
    return expr


def write_sidecars(ground_truth: DataFrame, path: str) -> None:
    """One JSON Lines sidecar folder per entity under ``path``."""
    rows = ground_truth.select(
        "entity",
        "record_id",
        F.map_from_arrays(
            F.array(anomaly_label(F.col("entity")), F.lit("data_defect")),
            F.array(F.col("anomaly"), F.col("data_defect")),
        ).alias("labels"),
    )
    rows.write.mode("overwrite").partitionBy("entity").json(path)


def read_sidecars(spark: SparkSession, path: str) -> DataFrame:
    """(entity, record_id, label, value), one row per record and label."""
    df = spark.read.schema(_SIDECAR).json(path)
    return df.select("entity", "record_id", F.explode("labels").alias("label", "value"))
