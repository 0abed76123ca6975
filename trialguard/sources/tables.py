"""Reading the landed tables with their declared schemas (no inference)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trialguard.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table; the project's tables are read with their declared schema so
    that a missing or retyped column fails fast instead of being inferred."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shipments")


def sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sites")


def dosing_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dosing_events")


def landing_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_shipments")


def ground_truth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ground_truth")
