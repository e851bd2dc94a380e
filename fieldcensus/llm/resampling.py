"""Choosing documents that read like a target, by importance resampling.

Two generative models, one of the target texts and one of all texts, hold the frequency
of each hashed word and word pair. A document's weight is the ratio of its probability
under both, and a Gumbel top-k draws documents without replacement by their weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcensus.llm.keymap import key_map, may_be_in
from fieldcensus.llm.words import WordHashes, ngrams, slices, words_of
from fieldcensus.scratch import stored

SLOTS = 10_000
#: Rows among which the last place of a top-k is settled by sorting.
_FEW = 10_000


def _slots(text: str | None, hashes: WordHashes) -> np.ndarray:
    words = hashes.of(words_of(text))
    runs = [ngrams(words, width) for width in (1, 2) if len(words) >= width]
    return (np.concatenate(runs) % np.uint64(SLOTS)).astype(np.int64) if runs else np.zeros(0, np.int64)


def _slot_counts(texts: DataFrame) -> np.ndarray:
    """How often each slot occurs in all texts, and one more."""

    def run(batches):
        counts, hashes = np.zeros(SLOTS, np.int64), WordHashes()
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                np.add.at(counts, _slots(text, hashes), 1)
        yield pa.record_batch([pa.array(np.arange(SLOTS)), pa.array(counts)], ["slot", "n"])

    counts = np.ones(SLOTS)
    for slot, n in texts.mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n")).collect():
        counts[slot] += n
    return counts


def log_ratios(docs: DataFrame, targets: DataFrame) -> np.ndarray:
    """For each slot the log of its frequency in target texts over that in all.

    ``docs`` is (id, text), ``targets`` (id). Only texts that may be targets are moved.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(key_map(targets.select(F.xxhash64("id"))))

    def run(batches):
        for batch in slices(batches):
            hit = may_be_in(wanted.value, batch.column(2).to_numpy())
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["id", "text"]).filter(pa.array(hit))

    likely = docs.select("id", "text", F.xxhash64("id")).mapInArrow(run, docs.schema)
    of_all, of_target = _slot_counts(docs.select("text")), _slot_counts(likely.join(targets, "id", "left_semi").select("text"))
    return np.log(of_target / of_target.sum()) - np.log(of_all / of_all.sum())


def top_k(df: DataFrame, value: str, tie: str, k: int) -> DataFrame:
    """The k rows with the largest values, ties to the smaller ``tie``, without sorting the table.

    The range that holds the k-th value is narrowed by counting, until few rows or only
    equal values are left in it. Rows equal in both columns are kept or dropped together.
    """
    low, high, n = df.agg(F.min(value), F.max(value), F.count(value)).first()
    if k >= n:
        return df
    if k <= 0:
        return df.limit(0)
    above = 0  # rows over the range
    while low < high and n > _FEW:
        slot = F.least(F.floor((F.col(value) - low) / (high - low) * 1000), F.lit(999)).alias("slot")
        inside = df.where(F.col(value).between(low, high)).groupBy(slot)
        for row in sorted(inside.agg(F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high")).collect(), reverse=True):
            if above + row["n"] >= k:
                low, high, n = row["low"], row["high"], row["n"]
                break
            above += row["n"]
    edge = df.where(F.col(value).between(low, high)).orderBy(F.desc(value), tie).select(value, tie).limit(k - above)
    last = edge.orderBy(value, F.desc(tie)).first()
    return df.where((F.col(value) > last[0]) | ((F.col(value) == last[0]) & (F.col(tie) <= last[1])))


def resample(docs: DataFrame, targets: DataFrame, k: int, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """k documents (id, log_weight, sort_key), drawn in proportion to how much they read like the targets.

    ``targets`` holds ids of target documents. log_weight is the log of the importance
    weight, sort_key that with Gumbel noise, which depends on the seed and the id only.
    Null and empty texts weigh 0. Rows without id are never drawn; rows repeated with one
    id are drawn together. With no targets all slots weigh nearly alike.
    """
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    targets = targets.select(F.col(f"`{id_col}`").alias("id"))
    shared = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, targets))

    def run(batches):
        hashes = WordHashes()
        for batch in slices(batches):
            weights = [float(shared.value[_slots(x, hashes)].sum()) for x in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(weights, pa.float64())], ["id", "log_weight"])

    chance = (F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = docs.where("id is not null").mapInArrow(run, f"id {docs.dtypes[0][1]}, log_weight double")
    weighed = stored(weighed.withColumn("sort_key", F.col("log_weight") - F.log(-F.log(chance))), "weighed")
    return top_k(weighed, "sort_key", "id", k).withColumnRenamed("id", id_col)


def resample_by_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that read like those labelled good, as many as the labels' share of good ones suggests."""
    good = F.col("quality") == 1
    share = labels.where("quality is not null").agg(F.avg(good.cast("double"))).first()[0]
    return resample(docs, labels.where(good), round(docs.count() * (1.0 if share is None else share)))
