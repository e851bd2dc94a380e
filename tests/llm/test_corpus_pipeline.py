"""Stages of the corpus pipeline on small made-up texts."""

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from fieldcensus.llm import mixing
from fieldcensus.scratch import stored


def test_mixed_documents_come_in_the_order_of_their_blocks(spark):
    source = F.when(F.col("id") < 60, "large").otherwise("small").alias("source")
    text = F.repeat(F.lit("word "), 40_000).alias("text")
    docs = spark.range(80).select(F.col("id").alias("doc_id"), source, text)
    placed = mixing.mix_sources(docs).select("mix_block", "mix_place", "doc_id").collect()
    assert len({r["mix_block"] for r in placed}) > 2
    got = corpus_pipeline.mix_to_weights(spark, docs, "").select("doc_id").collect()
    assert [r["doc_id"] for r in got] == [r["doc_id"] for r in sorted(placed)]


def test_one_document_stays_of_each_group_whatever_the_ids(spark):
    def text(group, i):
        return " ".join(f"word{group}x{k}" for k in range(60)) + f" end{i}"

    rows = [(2, text(0, 0)), (1, text(0, 1)), (1, text(0, 1)), (None, text(0, 2)), (None, text(1, 0)), (None, text(1, 1)), (5, text(2, 0)), (5, text(3, 0)), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_near_duplicate(spark, docs, "").collect()
    assert sorted((r["text"] or "").split(" ")[0] for r in kept) == ["", "word0x0", "word1x0", "word2x0", "word3x0"]
    assert (1, text(0, 1)) in [tuple(r) for r in kept]


def test_documents_of_files_are_not_copied_to_number_them(spark, scratch, monkeypatch):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, "g h i j k l"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{scratch}/docs")
    monkeypatch.delattr(corpus_pipeline, "stored")
    kept = corpus_pipeline.keep_one_near_duplicate(spark, spark.read.parquet(f"{scratch}/docs"), "").collect()
    assert sorted(map(tuple, kept), key=str) == [(1, "a b c d e f"), (2, None), (None, "g h i j k l")]


def test_intermediate_tables_are_written_by_methods_that_the_jvm_compiles(spark):
    def limit(batches):
        for _ in batches:
            yield pa.record_batch([[int(TaskContext.get().getLocalProperty("spark.sql.codegen.hugeMethodLimit"))]], ["size"])

    assert {r["size"] for r in stored(spark.range(1).mapInArrow(limit, "size long"), "limits").collect()} == {8000}


def test_near_copies_keep_the_lines_they_share(spark):
    shared = "\n".join(" ".join(f"word{line}x{k}" for k in range(20)) for line in range(5))
    texts = [f"{shared}\ncopy {i}" for i in range(100)] + [f"Menu\nstory {i} of its own" for i in range(200)]
    docs = spark.createDataFrame([(i, "site", text) for i, text in enumerate(texts)], "doc_id long, source string, text string")
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_site_boilerplate(spark, docs, "").collect()}
    assert [got[i] for i in range(300)] == [text.removeprefix("Menu\n") for text in texts]


def test_token_ids_take_the_place_of_the_text(spark):
    docs = spark.createDataFrame([(1, "a", "hello"), (None, None, None)], "doc_id long, source string, text string")
    got = corpus_pipeline.encode(spark, docs, "")
    assert got.columns == ["doc_id", "source", "token_ids"]
    assert [(r["doc_id"], r["source"], len(r["token_ids"]) > 0) for r in got.collect()] == [(1, "a", True), (None, None, False)]
