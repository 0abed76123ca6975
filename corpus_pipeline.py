"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; run() writes it as Parquet below
the session's checkpoint folder and gives the table to the next stage. All stages but the last
return the columns of `documents`. Null texts pass every stage: they are kept if the quality model
keeps empty texts, and are packed as an end token alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialguard.llm import near_duplicates, packing, personal_data, quality_model, repeated_text
from trialguard.llm.stored import stored


def _with_length(docs: DataFrame) -> DataFrame:
    """docs with n_chars, where there is such a column, brought up to date."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labelled ones, doesn't reject."""
    model = quality_model.fit_on_labels(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = quality_model.score_documents(docs, model, result="_score")
    return scored.where(F.col("_score") >= quality_model.THRESHOLD).drop("_score")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.keep_one(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of 200 bytes or more that occur elsewhere."""
    return _with_length(repeated_text.without_repeats(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return _with_length(personal_data.mask(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of 2048 tokens, one row for each document's piece."""
    return packing.pack(docs)


STAGES = [
    ("quality model", keep_good),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in tables_dir; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
