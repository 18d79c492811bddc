"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import write_table


def _state(links: DataFrame) -> tuple:
    """A fingerprint of a set of links: their number and the sum of their hashes."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (long columns a and b): node, root.

    The root is the component's smallest node. Links are rewired in rounds toward the
    smallest neighbour, first those to larger nodes, then those to smaller ones, until every
    node hangs on its root; the number of rounds grows with the logarithm of the graph. A
    node's links are only ever aggregated and joined, never gathered. No links, no rows.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = write_table(spark, links, "links")
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = write_table(spark, large, "links")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")) \
            .unionByName(low.select("a", F.col("low").alias("b"))).distinct()
        links = write_table(spark, small, "links")
        if (now := _state(links)) == state:
            break
        state = now
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
