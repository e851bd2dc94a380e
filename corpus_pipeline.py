"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, lake) and returns the documents that the next one
works on, with the same columns; the last one returns their token ids.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcensus.llm import bpe, language, line_dedup, mixing, ngram_join
from fieldcensus.operators.order import has_row_index, is_whole_files, scan_order
from fieldcensus.scratch import stored

#: A document whose language is less certain than this is taken for noise.
LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, lake: str) -> DataFrame:
    """Documents in a language that the labelled ones name; texts without letters go."""
    model = language.train_language_model(docs.select("text", "lang"))
    found = language.identify_language(docs, model)
    kept = found.where(found.lang_pred != language.UNDETERMINED).where(found.score >= LEAST_LANGUAGE_SCORE)
    return kept.select(*docs.columns)


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, lake: str) -> DataFrame:
    """Documents without the lines that are common within their source; near copies keep what they share."""
    return line_dedup.drop_boilerplate(docs, near_copies_once=True)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, lake: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates.

    Ids may be missing or repeated, so each row has a key of its own, ordered by id with missing ones last.
    Rows of files are told apart by their place there, and others are numbered in a stored copy.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", scan_order(docs).alias("row"))
    keyed = docs.withColumn("row_key", key)
    if not (is_whole_files(docs) and has_row_index(docs)):
        keyed = stored(keyed, "keyed")
    groups = ngram_join.near_duplicates(keyed, id_col="row_key")
    copies = groups.where("row_key != component_id").select("row_key")
    return keyed.join(copies, "row_key", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, lake: str) -> DataFrame:
    """Documents of small sources come up to twice, so that the largest source weighs less.

    Rows come in their mixed order, and each file written of them holds whole blocks.
    """
    mixed = mixing.mix_sources(docs).repartitionByRange("mix_block").sortWithinPartitions("mix_block", "mix_place")
    return mixed.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, lake: str) -> DataFrame:
    """Token ids of every document."""
    tokens = bpe.encode_documents(docs.select("doc_id", "source", "text"), bpe.load_codec(), ids_col="text")
    return tokens.withColumnRenamed("text", "token_ids")


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_site_boilerplate),
    ("near duplicates", keep_one_near_duplicate),
    ("source mixing", mix_to_weights),
    ("token encoding", encode),
]


def run(spark: SparkSession, lake: str) -> DataFrame:
    """All stages over the lake's documents; each stage's result is written and read again."""
    docs = spark.read.parquet(posixpath.join(lake, "documents.parquet"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, lake), f"pipeline/{name.replace(' ', '-')}")
    return docs
