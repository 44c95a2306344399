"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node of ``links`` (a long, b long).

    Star contraction: in turns, every node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows, until each component is a star
    around its smallest node. A step costs a few shuffles of the links, their
    number never grows, and a chain shrinks by half at each step. A node with
    very many links is summed up before the shuffle and joined back by Spark,
    which splits skewed joins. Links of a node to itself, or with a null end,
    count for nothing; nodes without other links aren't returned.
    """
    stars = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .distinct(), "links")
    state = None
    while True:
        both = stars.union(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        larger = (_with_smallest(both).where("root > node")
                  .select(F.col("root").alias("node"), F.col("smallest").alias("root")))
        known = _with_smallest(larger)
        smaller = (known.where("root > smallest").select(F.col("root").alias("node"), F.col("smallest").alias("root"))
                   .union(known.select("node", F.col("smallest").alias("root"))))
        stars = stored(smaller.distinct(), "links")
        seen, state = state, stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == seen:
            return stars.withColumnRenamed("root", "component").union(stars.select("root", "root").distinct())


def _with_smallest(links: DataFrame) -> DataFrame:
    """``links`` with the smallest of each node's neighbours and itself."""
    smallest = links.groupBy("node").agg(F.min("root").alias("smallest"))
    return links.join(smallest, "node").withColumn("smallest", F.least("node", "smallest"))
