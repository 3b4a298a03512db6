"""Connected components of a large graph by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.llm.texts import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (columns a and b): the smallest node it can reach.

    Each round hangs every node's neighbours on the smallest of them, first the
    larger neighbours and then the smaller ones. Long chains shorten by a factor
    each round, and no step gathers the neighbours of a node in one place.
    """
    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    links = staged(links.where("node <> component").distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.least(F.min("component"), F.col("node")).alias("least"))
        larger = both.where("component > node").join(least, "node")
        hung = larger.select(F.col("component").alias("node"), F.col("least").alias("component")).distinct()
        least = hung.groupBy("node").agg(F.min("component").alias("least"))
        smaller = hung.join(least, "node")
        links = smaller.select(F.explode(F.array(
            F.struct("node", F.col("least").alias("component")), F.struct(F.col("component").alias("node"), F.col("least").alias("component"))
        )).alias("link")).select("link.*").where("node <> component").distinct()
        links = staged(links, "links")
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, component))")).first()
        if state == before:
            return links
        before = state
