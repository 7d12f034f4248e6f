"""Connected components of a large graph, by alternating star contractions.

Every round moves edges towards the smallest neighbour, first from each node to
its larger neighbours and then to its smaller ones, until each component is a
star around its smallest node. A round is two aggregations and two joins over
the edges; no component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` has the columns a and b. Returns node and component, its smallest node.

    Nodes without an edge, and the smallest node of each component, have no row.
    """
    star = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u != v")
    star = star.distinct().checkpoint()
    mark = None
    while True:
        found = star.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if found == mark or not found[0]:
            return star.select(F.col("u").alias("node"), F.col("v").alias("component"))
        mark = found
        both = star.unionByName(star.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        outward = both.join(lowest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        nearest = outward.groupBy("u").agg(F.min("v").alias("low"))
        inward = outward.join(nearest, "u").filter("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        star = inward.unionByName(nearest.select("u", F.col("low").alias("v"))).distinct().checkpoint()
