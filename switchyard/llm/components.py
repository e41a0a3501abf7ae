"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and root (the smallest node reachable) for every node of links (a, b).

    Alternates two steps: each node links its larger neighbours to its smallest neighbour, then
    its smaller neighbours and itself. Distances shrink by a factor each time, so the number of
    rounds grows with the logarithm of a component's diameter. Every round is stored, which
    cuts the lineage; only the count and a checksum of the links reach Spark's driver. The joins
    are sorted ones, since a broadcast would gather a row for every node there.
    """
    links = materialize(_ordered(links))
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        outward = _ordered(both.join(smallest.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = outward.groupBy("a").agg(F.min("b").alias("low"))
        inward = outward.join(lowest.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = materialize(_ordered(inward.unionByName(lowest.withColumnRenamed("low", "b"))))
        before, state = state, _state(links)
        if state == before:
            break
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links between different nodes, the larger node first."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
