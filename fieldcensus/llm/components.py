"""Connected components of a table of links, by alternating large and small stars.

Every round points the nodes around each node at the smallest one there, so a
component becomes a star around its smallest node in a number of rounds that
grows with the logarithm of its size. Links stay distributed; a node with very
many links is one aggregate that is combined within tasks first, and a join that
adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcensus.scratch import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    larger = both.where("other > node").join(least, "node")
    return larger.select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    joined = links.join(links.groupBy("high").agg(F.min("low").alias("least")), "high")
    moved = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined.select(moved.alias("high"), F.col("least").alias("low")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node; component is the smallest node reachable.

    ``links`` has two columns of one orderable type. Repeated links, links in both
    directions, links of a node to itself and nulls are allowed and add nothing.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = stored(
        links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links"
    )
    state = F.struct(F.count("*"), F.bit_xor(F.xxhash64("high", "low")))
    before, now = None, links.agg(state).first()[0]
    while now != before:
        links = stored(_small_star(_large_star(links)), "links")
        before, now = now, links.agg(state).first()[0]
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
