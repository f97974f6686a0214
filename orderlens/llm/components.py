"""Connected components: of a few links inside a task, and of a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import discard, store


class Forest:
    """Groups of the numbers 0 to n-1 that links have joined; each group's root is its smallest."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = self.root[a], self.root[b]
            open_ = x != y
            a, b, x, y = a[open_], b[open_], x[open_], y[open_]
            if not len(a):
                return
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(above := self.root[self.root], self.root):
                self.root = above

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """One link from each other member to its root: what other tasks need to know."""
        member = np.flatnonzero(self.root != np.arange(len(self.root)))
        return member, self.root[member]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node with a link to another; links: long columns a and b.

    component is the smallest node that is reachable. Every pass points the larger
    neighbours of each node at its smallest one, then the node and its smaller
    neighbours too, until a pass changes nothing; the number of passes grows with the
    logarithm of the nodes. A node's smallest neighbour is found by a partial
    aggregate, so a node with very many links is not gathered anywhere. Links with a
    null end are ignored.
    """
    spark = links.sparkSession
    pairs, path = store(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    seen = _state(pairs)
    while seen[0]:
        both = pairs.union(pairs.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("root"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("root").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("root"))
        small = large.join(least, "u").where("v <> root").select(F.col("v").alias("u"), F.col("root").alias("v"))
        after, new_path = store(small.union(least).distinct(), "links")
        now = _state(after)
        discard(spark, path)
        pairs, path = after, new_path
        if now == seen:
            break
        seen = now
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _state(pairs: DataFrame) -> tuple:
    """Row count and hash of a set of links, equal only if the set is."""
    hashed = F.xxhash64("u", "v")
    return tuple(pairs.agg(F.count("*"), F.bit_xor(hashed), F.sum(F.shiftright(hashed, 20))).first())
