"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slaterank.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each linked node; the component is its smallest node.

    ``links`` has columns a and b. Each pass first hangs the larger neighbours of
    every node, then all its smaller ones, under the smallest neighbour, until
    nothing changes. The passes grow with the logarithm of the graph. Smallest
    neighbours are aggregated before they are joined back, so a node with very many
    links is no group in one task.
    """
    hung = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a > b")
        .distinct(),
        "links",
    )
    before = None
    while True:
        state = tuple(hung.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first())
        if state == before or not state[0]:
            return hung.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                hung.select("b", "b").distinct()
            )
        before = state
        both = hung.union(hung.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        wide = stored(
            both.join(least, "a").where("b > a").select(F.col("b").alias("a"), "root").distinct(),
            "links",
        ).withColumnRenamed("root", "b")
        least = wide.groupBy("a").agg(F.min("b").alias("root"))
        lower = wide.join(least, "a").where("b > root").select("b", "root")
        hung = stored(
            lower.union(least).distinct().toDF("a", "b"),
            "links",
        )
