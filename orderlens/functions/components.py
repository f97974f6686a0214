"""Groups of nodes that are connected by links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.plans.storage import materialize


def connected_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, group) per node; group is the smallest node that it reaches over links (a, b).

    Each pass gives a node the smallest group among its own and its neighbours', then the group
    of that group. The number of passes grows with the logarithm of the longest way between two
    nodes, or little more.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    groups = materialize(nodes.select("node", F.col("node").alias("group")))
    while True:
        near = both.join(groups, F.col("a") == F.col("node")).groupBy("b").agg(F.min("group").alias("near"))
        least = groups.join(near, F.col("node") == F.col("b"), "left").select("node", "group", F.least("group", "near").alias("least"))
        above = groups.select(F.col("node").alias("least"), F.col("group").alias("above"))
        after = materialize(least.join(above, "least").select("node", F.col("group").alias("before"), F.least("least", "above").alias("group")))
        moved = after.where("before <> group").limit(1).count()
        groups = after.select("node", "group")
        if not moved:
            return groups
