"""Mixing sources to target weights, for the order in which a model reads a corpus.

Sources are weighted by their share of the tokens to a power between 0 (all alike)
and 1 (as they are). The power is found by narrowing it down until the mix meets a
target entropy, or repeats no source more often than a limit. The weights become
blocks: each block of the mixed stream has every source's part of the token budget,
and within its source a document comes at a place given by a fixed permutation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldcensus.llm.columns import numbered
from fieldcensus.scratch import stored

#: Documents of a source whose places are summed up together.
_PORTION = 5_000


def word_count(text: Column) -> Column:
    """Words of a text, and one for its end, so that an empty document counts as well."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long") + 1


def mixing_exponent(sources: DataFrame, repetition_limit: float = 2.0, entropy: float | None = None) -> float:
    """The power of token shares that meets the target; ``sources`` has a column ``share``.

    With ``entropy`` (in nats) it is the one whose weights have that entropy, else the
    smallest that repeats no source more than ``repetition_limit`` times as often as
    the least repeated one. A target out of reach gives the nearest end, 0 or 1.
    """
    largest = sources.agg(F.max("share")).first()[0]
    if largest is None:
        return 1.0

    def measure(power: float) -> Column:
        if entropy is None:
            return F.max(F.pow(F.col("share") / largest, F.lit(power - 1)))
        part = F.pow("share", F.lit(power))
        return F.log(F.sum(part)) - power * F.sum(part * F.log("share")) / F.sum(part)

    target = repetition_limit if entropy is None else entropy
    low, high, steps = 0.0, 1.0, 16
    for _ in range(5):  # both measures fall as the power grows
        powers = [low + (high - low) * i / steps for i in range(steps + 1)]
        values = sources.agg(*[measure(p).alias(f"p{i}") for i, p in enumerate(powers)]).first()
        met = next((i for i, v in enumerate(values) if v <= target * (1 + 1e-12)), steps)
        if met == 0:
            return low
        low, high = powers[met - 1], powers[met]
    return high


def mix_sources(
    docs: DataFrame,
    repetition_limit: float = 2.0,
    entropy: float | None = None,
    block_tokens: int = 1_000_000,
    seed: int = 0,
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """The documents in their mixed order, with columns mix_tokens, mix_epoch, mix_block and mix_place.

    The source that is repeated least comes once, so every row comes at least once; a
    row of a source with a higher weight comes again in later epochs, the last of which
    may be partial. Read blocks by mix_block, rows within one by mix_place. A null
    source is a source of its own; null and empty texts count one token. Equal rows
    are as many rows. Existing columns of the four names are replaced.
    """
    names = ("mix_tokens", "mix_epoch", "mix_block", "mix_place")
    docs, renamed, given = numbered(docs.drop(*names))
    docs = docs.withColumns(
        {
            "mix_tokens": word_count(F.col(renamed[text_col]).cast("string")),
            "mix_row": F.xxhash64(F.lit(seed), *docs.columns),
            "mix_source": F.xxhash64(renamed[source_col]),
        }
    )
    known = stored(docs.select("mix_source", "mix_tokens", "mix_row"), "mixing")
    sources = known.groupBy("mix_source").agg(F.sum("mix_tokens").alias("total"), F.count("*").alias("n"))
    all_tokens = known.agg(F.sum("mix_tokens")).first()[0] or 1
    sources = stored(sources.withColumn("share", F.col("total") / F.lit(all_tokens)), "sources")
    power = mixing_exponent(sources, repetition_limit, entropy)
    largest = sources.agg(F.max("share")).first()[0] or 1.0
    sources = sources.select(
        "mix_source",
        F.col("total").alias("mix_total"),
        F.pow(F.col("share") / largest, F.lit(power - 1)).alias("mix_epochs"),
        F.ceil(F.col("n") / _PORTION).alias("mix_portions"),
    )
    budget = sources.agg(F.sum(F.col("mix_total") * F.col("mix_epochs"))).first()[0] or 1
    blocks = math.ceil(budget / block_tokens)

    # A document's place in its source: the tokens of earlier portions, and those before it in its own.
    portion = F.pmod("mix_row", "mix_portions")
    earlier = Window.partitionBy("mix_source").orderBy("mix_portion").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        known.join(sources, "mix_source")
        .groupBy("mix_source", portion.alias("mix_portion"))
        .agg(F.sum("mix_tokens").alias("tokens"))
        .select("mix_source", "mix_portion", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("mix_start"))
    )
    order = (F.xxhash64("mix_row"), F.col("mix_row"))
    within = Window.partitionBy("mix_source", "mix_portion").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        docs.join(sources, "mix_source")
        .withColumn("mix_portion", portion)
        .withColumn("mix_before", F.sum("mix_tokens").over(within) - F.col("mix_tokens"))
        .join(starts, ["mix_source", "mix_portion"])
    )
    epoch = F.explode(F.sequence(F.lit(0), F.ceil("mix_epochs").cast("int") - 1))
    passed = F.col("mix_epoch") + (F.col("mix_start") + F.col("mix_before")) / F.col("mix_total")
    copies = placed.withColumn("mix_epoch", epoch).where((F.col("mix_epoch") == 0) | (passed < F.col("mix_epochs")))
    return copies.withColumns(
        {
            "mix_block": F.least(F.floor(passed / F.col("mix_epochs") * blocks), F.lit(blocks - 1)),
            "mix_place": F.xxhash64("mix_row", "mix_epoch"),
        }
    ).select(*given, *names)
