"""Connected components of a link table, computed by Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.shared import stored


def _point_to_least(links: DataFrame, upward: bool) -> DataFrame:
    """Let every node hand its least neighbour to its larger (``upward``) or smaller neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    near = links.join(least, "a")
    if upward:
        return near.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    return near.select(F.explode(F.array(
        F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
        F.struct("a", F.col("least").alias("b")))).alias("link")).select("link.*").where("a <> b")


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the least node that it reaches: node, component.

    ``links`` has two columns of nodes. Rounds alternate between two steps that
    only aggregate and join, until every node points straight at the least node
    of its component; the number of rounds grows with the logarithm of the
    longest path. Each round is written to the shared folder. Nodes without
    links do not appear.
    """
    a, b = links.columns
    links = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct(),
                   "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        links = stored(_point_to_least(_point_to_least(both, True).distinct(), False).distinct(), "links")
