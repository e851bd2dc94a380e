"""Ready-made corpus jobs over a lake folder: one function of (spark, lake) each."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcensus.llm import (
    bpe,
    language,
    lattice_lm,
    line_dedup,
    merkle,
    minhash,
    mixing,
    ngram_join,
    personal_data,
    resampling,
    token_alignment,
    vectors,
)


def _table(spark: SparkSession, lake: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(lake, f"{name}.parquet"))


def near_duplicate_documents(spark: SparkSession, lake: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.near_duplicates(_table(spark, lake, "documents"), width=3, percent=90)


def document_token_digests(spark: SparkSession, lake: str) -> DataFrame:
    """Token counts and digests of every document, and of its text after decoding."""
    return bpe.token_digests(spark, _table(spark, lake, "documents"))


def document_languages(spark: SparkSession, lake: str) -> DataFrame:
    """The predicted language of every document."""
    return language.document_languages(spark, _table(spark, lake, "documents"))


def source_mixture(spark: SparkSession, lake: str) -> DataFrame:
    """The mixed reading order of all documents; no source is repeated over twice."""
    mixed = mixing.mix_sources(_table(spark, lake, "documents").select("doc_id", "source", "text"))
    return mixed.drop("text")


def pages_without_boilerplate(spark: SparkSession, lake: str) -> DataFrame:
    """The text of every page without the lines that its site repeats."""
    pages = _table(spark, lake, "pages").select(
        "page_id", F.expr("try_parse_url(url, 'HOST')").alias("host"), line_dedup.page_text(F.col("html")).alias("text")
    )
    return line_dedup.drop_boilerplate(pages, host_col="host", ratio=0.1)


def personal_data_in_documents(spark: SparkSession, lake: str) -> DataFrame:
    """Where each document holds personal data, and how much of each kind."""
    return personal_data.personal_data_digests(_table(spark, lake, "documents"))


def document_likelihoods(spark: SparkSession, lake: str) -> DataFrame:
    """How probable a language model finds each document."""
    return lattice_lm.score_documents(_table(spark, lake, "documents"))


def nearest_embeddings(spark: SparkSession, lake: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all."""
    embeddings = _table(spark, lake, "embeddings")
    return vectors.nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"))


def document_fingerprints(spark: SparkSession, lake: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it, compared."""
    return merkle.compare_with_edits(_table(spark, lake, "documents"))


def quality_resample(spark: SparkSession, lake: str) -> DataFrame:
    """Documents drawn by how much they read like those that reviewers found good."""
    return resampling.resample_by_quality(_table(spark, lake, "documents"), _table(spark, lake, "labels"))


def token_correspondence(spark: SparkSession, lake: str) -> DataFrame:
    """How the byte-level tokens and the pieces of every document correspond."""
    return token_alignment.alignment_report(_table(spark, lake, "documents"))


def documents_kept_once(spark: SparkSession, lake: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs; the smallest id of each is kept."""
    groups = minhash.near_duplicates(_table(spark, lake, "documents"), width=2, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
