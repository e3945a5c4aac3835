"""Connected components: inside one task, and over a whole edge table."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import save


def local_components(n: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest member of each point's component, for points 0..n-1 linked by ``pairs``.

    Pairs come in pieces, so all links of a dense group are never in memory together.
    """
    root = np.arange(n)
    for a, b in pairs:
        while len(a):
            ra, rb = root[a], root[b]
            apart = ra != rb
            if not apart.any():
                break
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while not np.array_equal(step := root[root], root):
                root = step
    return root


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a long, b long): equal roots, same component.

    Each round every node joins the neighbour that comes first in a random order
    drawn for that round, and the graph shrinks to those leaders: by a constant
    factor on average, whatever its shape. No step gathers a node's neighbours;
    minima are pre-aggregated, and joins look up one row per node. Finished when
    no edge is left. Null and self edges are ignored.
    """
    ends = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a != b")
    ends = save(ends.union(ends.select("b", "a")).distinct())
    rounds = []
    while ends.take(1):
        order = lambda c: F.struct(F.xxhash64(F.lit(len(rounds)), c).alias("h"), c.alias("id"))
        first = F.min(order(F.col("b")))
        leader = ends.groupBy(F.col("a").alias("node")).agg(first.alias("near")).select(
            "node", F.least("near", order(F.col("node")))["id"].alias("up"))
        leader = save(leader)
        rounds.append(leader)
        up = lambda end, to: leader.select(F.col("node").alias(end), F.col("up").alias(to))
        ends = save(ends.join(up("a", "ua"), "a").join(up("b", "ub"), "b")
                    .where("ua != ub").select(F.col("ua").alias("a"), F.col("ub").alias("b")).distinct())
    if not rounds:
        return ends.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = rounds[0].select("node", F.col("up").alias("root"))
    for later in rounds[1:]:
        step = later.select(F.col("node").alias("root"), "up")
        found = found.join(step, "root", "left").select("node", F.coalesce("up", "root").alias("root"))
    return found
