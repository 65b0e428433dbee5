"""Connected components of a graph of links, as DataFrame joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.common import join_by_shuffle, store


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id of the component) of every node that ``links`` (``a``, ``b``) connects.

    Each round ties the larger neighbours of every node to its smallest neighbour, and then the smaller ones.  Both
    keep the components and flatten them, so after a number of rounds that grows with the logarithm of the longest
    path every node is tied to the smallest one.  Nothing but two checksums reaches the driver.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = store(links.where("a <> b").select(larger, smaller).distinct(), "links")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).head()
        if now == before or now[0] == 0:
            return edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        tied = join_by_shuffle(both, least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = tied.groupBy("a").agg(F.min("b").alias("least"))
        inner = join_by_shuffle(tied, least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = store(inner.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For each node of a small graph, given as a square matrix of links, the first node of its component."""
    roots = np.full(len(linked), -1)
    for start in range(len(linked)):
        if roots[start] < 0:
            reached = front = np.arange(len(linked)) == start
            while front.any():
                front = linked[front].any(0) & ~reached
                reached = reached | front
            roots[reached] = start
    return roots
