"""Intermediate results as tables on storage that all executors share, and keys for texts."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialguard.plans.warehouse import checkpoint_root


def stored(rows: DataFrame, name: str) -> DataFrame:
    """rows, written below the session's checkpoint folder and read from there.

    Later steps then read the table instead of doing the work again, also after an executor is lost.
    """
    path = f"{checkpoint_root(rows.sparkSession)}/{name}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def text_key(text: Column) -> dict[str, Column]:
    """128 bits that stand for a text."""
    return {"h1": F.xxhash64(text), "h2": F.xxhash64(F.lit(1), text)}
