"""Connected components of a graph too large for one task.

Each round draws every node's neighbours to the smallest node it knows of: first its larger
neighbours, then the smaller ones (the large-star and small-star steps of Kiveris et al., 2014).
The number of rounds grows with the logarithm of the longest path. Minima are combined before the
shuffle and joins split hot keys, so a node may have any number of neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecast.session import materialize


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Edges (u, v) as (u, v, m), where m is the smallest of u and all its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node has one edge to a smaller node that has none itself."""
    v, m = F.struct(F.col("v").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")), F.struct(F.col("m").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    nodes = edges.select(F.inline(F.array(v, m))).groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.agg(F.count_if(F.expr("up + down > 1 AND up > 0"))).first()[0] == 0


def connected_components(edges: DataFrame, label: str = "components") -> DataFrame:
    """(node, component) for every node on an edge (a, b); a component is named by its smallest node.

    Both columns are longs without nulls. Edges may repeat or run both ways; one that joins a node
    to itself is ignored.
    """
    now = materialize(edges.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("m")).filter("v > m").distinct(), label)
    while not _is_settled(now):
        both = now.select(F.col("v").alias("u"), F.col("m").alias("v")).union(now.select(F.col("m").alias("u"), "v"))
        down = _to_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        own = down.select("u", F.col("u").alias("v"))
        now = materialize(_to_smallest(down.union(own)).filter("v > m").select("v", "m").distinct(), label)
    roots = now.select(F.col("m").alias("node")).distinct()
    return now.select(F.col("v").alias("node"), F.col("m").alias("component")).union(roots.select("node", F.col("node").alias("component")))
