"""Connected components of any size and shape.

Each round first links every node's larger neighbours to its smallest one, then
its smaller neighbours likewise.  Paths shrink by a constant factor per round,
so the number of rounds grows with the logarithm of the longest chain, and the
loop ends only when every node is linked straight to its component's smallest.  Rounds are checkpointed, and the
minimum per node is stored before the join, which lets Spark split that join
where one node has a large share of all edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.session import cut_lineage


def _is_done(edges: DataFrame) -> bool:
    """Whether every node is linked to one node, which is itself linked to none."""
    n, nodes = edges.agg(F.count("u"), F.count_distinct("u")).first()
    return n == nodes and not edges.select("u").intersect(edges.select("v")).take(1)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all nodes with a link.

    ``edges`` has two columns of one orderable type; rows with a null or with
    twice the same node are no links.
    """
    a, b = edges.columns
    edges = cut_lineage(edges.where(F.col(a) != F.col(b))
                        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    while not _is_done(edges):
        up = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
        smallest = cut_lineage(edges.union(up).groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")))
        edges = cut_lineage(up.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        smallest = cut_lineage(edges.groupBy("u").agg(F.min("v").alias("m")))
        both = edges.join(smallest, "u")
        edges = cut_lineage(both.select("u", F.col("m").alias("v"))
                            .union(both.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))).distinct())
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(edges.select("v", "v").distinct()))
