"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlrank.sources.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` with a smaller one in reach.

    ``links`` has two long columns, ``a`` and ``b``.  Nodes that are the
    smallest of their component, or have no link, get no row.  Each round
    ties every node to the smallest neighbour it knows of, first its larger
    neighbours and then its smaller ones, until all links of a component lead
    to its smallest node; the rounds grow with the logarithm of the longest
    path.  Links never outnumber those given, and every round is written to
    the shared folder, so a lost executor costs one round at most.
    """
    links = materialize(_ordered(links), "component-links")
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        star = _ordered(larger)
        root = star.groupBy("b").agg(F.min("a").alias("root"))
        smaller = star.join(root, "b").select("b", "a", "root")
        links = materialize(_ordered(smaller.select(F.explode(F.array("b", "a")).alias("a"), F.col("root").alias("b"))),
                            "component-links")
        new_state = _state(links)
        if new_state == state:
            return links.select(F.col("b").alias("node"), F.col("a").alias("component"))
        state = new_state


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the smaller node as ``a``, without links of a node to itself."""
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
