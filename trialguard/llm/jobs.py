"""Jobs over a folder of Parquet tables: each takes (spark, tables_dir) and returns its report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialguard.llm import bpe, language, near_duplicates, packing, page_text, personal_data, quality_model, quality_rules, repeated_text, token_counts, top_k, whitening


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document's text to word-level tokens and back."""
    return bpe.token_digests(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut every passage of 200 bytes or more that occurs elsewhere."""
    return repeated_text.repeat_report(_table(spark, tables_dir, "documents"))


def token_counts_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every document's byte-level tokens."""
    return token_counts.document_lengths(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.packed_pieces(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return page_text.page_texts(_table(spark, tables_dir, "pages"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find personal data in every document."""
    return personal_data.document_spans(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the five nearest vectors of every fiftieth one."""
    return top_k.nearest_vectors(_table(spark, tables_dir, "embeddings"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by counted rules and by likeness to trusted text."""
    return quality_rules.document_verdicts(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality with a model fitted on the labels."""
    return quality_model.quality_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share most of their word pairs."""
    return near_duplicates.document_groups(_table(spark, tables_dir, "documents"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project every embedding on the first four principal components, each scaled to variance 1."""
    return whitening.whitened_components(_table(spark, tables_dir, "embeddings"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tell the language of every document."""
    return language.document_languages(_table(spark, tables_dir, "documents"))
