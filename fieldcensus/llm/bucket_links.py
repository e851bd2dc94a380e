"""Links among shingle sets that share a bucket, however crowded the bucket is.

Near-duplicate operators propose pairs by putting sets in buckets. Here the proposals are
checked, from cheap to dear. Each set has a sketch, bits that say of how many shingles, odd
or even, fall in each slot. Two sets differ in at least as many shingles as their sketches
differ in bits, which rules out most pairs inside the join that makes them. Then outlines
are compared, sketches whose length grows with the set, and at last the shingles.

In every bucket the others are compared with one member, the hub. Only members that are
still in different components after that meet each other, so a large group of near copies
never lists all its pairs. What is handed on are links between whole components, however
many links of sets there are between two of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fieldcensus.llm.components import components
from fieldcensus.llm.keymap import key_map, may_be_in
from fieldcensus.llm.words import WordHashes, shingles, slices, words_of
from fieldcensus.scratch import stored

#: 64-bit words of a set's sketch.
SKETCH_WORDS = 32


def texts_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text_key, text): what the operators read of a table; text_key is the text's hash."""
    text = F.col(f"`{text_col}`").cast("string")
    return docs.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def shingle_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], np.ndarray]]:
    """Batches with the shingle sets of their last column, the text, and the sets' keys."""
    hashes = WordHashes()
    for batch in slices(batches):
        sets = [shingles(hashes.of(words_of(text)), width) for text in batch.column(batch.num_columns - 1).to_pylist()]
        yield batch, sets, np.array([xxh3_64_intdigest(x.tobytes()) for x in sets], np.uint64).view(np.int64)


def sketch(elements: np.ndarray, words: int = SKETCH_WORDS) -> np.ndarray:
    odd = np.bincount((elements >> np.uint64(24)).astype(np.int64) % (64 * words), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _outline(elements: np.ndarray) -> np.ndarray:
    """A sketch of four to eight bits a shingle; its length is a power of two."""
    return sketch(elements, 1 << (len(elements) // 16).bit_length())


def _few(differences: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    """Whether linked sets of n_a and n_b shingles can have so many differences."""
    return (100 + percent) * differences <= (100 - percent) * (n_a + n_b)


def _may_link(a: Column, b: Column, percent: int) -> Column:
    """Whether the sizes and sketches of two sets leave room for a link."""
    bits = [F.bit_count(a.sketch[i].bitwiseXOR(b.sketch[i])) for i in range(SKETCH_WORDS)]
    return (100 * F.least(a.n, b.n) >= percent * F.greatest(a.n, b.n)) & _few(sum(bits[1:], bits[0]), a.n, b.n, percent)


def _different_bits(a: Column, b: Column) -> Column:
    """In how many bits two outlines differ; the longer one is folded to the length of the other."""

    def folded(x: Column, other: Column) -> Column:
        half = F.size(other)
        halves = F.zip_with(F.slice(x, F.lit(1), half), F.slice(x, half + 1, half), lambda p, q: p.bitwiseXOR(q))
        return F.when(F.size(x) > half, halves).otherwise(x)

    bits = F.zip_with(folded(a, b), folded(b, a), lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    return F.aggregate(bits, F.lit(0), lambda total, n: total + n)


def _full_sets(docs: DataFrame, text_keys: DataFrame, width: int) -> DataFrame:
    """(set_key, n, outline, shingles) for the texts with these keys, and for a few others."""
    wanted = docs.sparkSession.sparkContext.broadcast(key_map(text_keys))

    def hits(batches):
        for batch in batches:
            yield batch.filter(pa.array(may_be_in(wanted.value, batch.column(0).to_numpy())))

    def run(batches):
        for _, sets, keys in shingle_sets(hits(batches), width):
            lists = [pa.array([f(x) for x in sets], pa.list_(pa.int64())) for f in (_outline, lambda x: x.view(np.int64))]
            yield pa.record_batch([pa.array(keys), pa.array([len(x) for x in sets], pa.int64()), *lists], names)

    names = ["set_key", "n", "outline", "shingles"]
    found = docs.select("text_key", "text").mapInArrow(run, "set_key long, n long, outline array<long>, shingles array<long>")
    return found.where("n > 0").dropDuplicates(["set_key"])


def _confirmed(pairs: DataFrame, sets: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b), of sizes that can link, whose full sets link."""
    pairs = stored(pairs.distinct(), "pairs")
    keys = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    full = stored(_full_sets(docs, sets.join(keys, "set_key").select("text_key"), width), "sets")
    outlines, full = full.select("set_key", "n", "outline"), full.select("set_key", "shingles")
    pairs = pairs.join(outlines.toDF("a", "n_a", "line_a"), "a").join(outlines.toDF("b", "n_b", "line_b"), "b")
    few = _few(_different_bits(F.col("line_a"), F.col("line_b")), F.col("n_a"), F.col("n_b"), percent)
    pairs = pairs.where(few).select("a", "b")
    pairs = pairs.join(full.toDF("a", "of_a"), "a").join(full.toDF("b", "of_b"), "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    links = pairs.where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")
    return stored(links, "linked")


def _between(links: DataFrame, labels: DataFrame) -> DataFrame:
    """The different pairs (a, b) of components that links of sets connect; a set without label is its own."""
    for side in ("a", "b"):
        links = links.join(labels.toDF(side, "of"), side, "left").withColumn(side, F.coalesce("of", side)).drop("of")
    return links.select("a", "b").where("a != b").distinct()


def links_in_buckets(
    members: DataFrame, sets: DataFrame, docs: DataFrame, width: int, percent: int, verify: Callable[[Column, Column], Column] | None = None
) -> DataFrame:
    """Pairs (a, b) of sets that connect all that links within buckets connect, and nothing else.

    ``members`` is (bucket, hub, set_key), one row for every set of a bucket but its hub;
    ``sets`` is (set_key, text_key, n, sketch), and ``docs`` is what ``texts_of`` gives.
    Sets link when 100 * intersection >= percent * union. ``verify`` may rule out more pairs, by the columns
    n, sketch and, if ``sets`` has it, signature of both.
    """
    about = sets.select("set_key", F.struct(*[c for c in sets.columns if c in ("n", "sketch", "signature")]).alias("about"))
    first = members.select(F.col("hub").alias("a"), F.col("set_key").alias("b")).distinct()
    for side in ("a", "b"):
        first = first.join(about.toDF(side, f"about_{side}"), side)
    about_a, about_b = F.col("about_a"), F.col("about_b")
    may_link = _may_link(about_a, about_b, percent)
    may_link = verify(about_a, about_b) & may_link if verify else may_link
    links = _confirmed(first.where(may_link).select("a", "b"), sets, docs, width, percent)

    labels = components(links).toDF("set_key", "label")
    others = members.select("bucket", "set_key").join(labels, "set_key", "left").withColumn("label", F.coalesce("label", "set_key"))
    apart = others.groupBy("bucket").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x < y").select("bucket")
    others = stored(others.join(apart, "bucket").join(about, "set_key"), "apart")
    a, b = (others.select("bucket", F.col("set_key").alias(x), F.col("label").alias(f"of_{x}"), F.col("about").alias(f"about_{x}")) for x in "ab")
    rest = a.join(b, "bucket").where("a < b and of_a != of_b").where(may_link).select("a", "b")
    return labels.toDF("a", "b").union(_between(_confirmed(rest, sets, docs, width, percent), labels))


def component_ids(rows: DataFrame, links: DataFrame, id_col: str) -> DataFrame:
    """(id, n_shingles, component_id) for ``rows`` (id, n_shingles, set_key): the smallest id that links reach."""
    labels = components(links).toDF("set_key", "label")
    rows = rows.select("id", "n_shingles", "set_key").join(labels, "set_key", "left").withColumn("label", F.coalesce("label", "set_key"))
    least = rows.where("label is not null").groupBy("label").agg(F.min("id").alias("least"))
    return rows.join(least, "label", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("least", "id").alias("component_id")
    )
