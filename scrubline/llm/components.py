"""Connected components of a large graph, by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of ``edges`` (two columns of integer ids): node, root, the least id reachable.

    Each round links all neighbours of a node to the least of them, which about
    halves the distance to the root; it ends when nothing changes. No
    neighbourhood is ever collected. Edges from a node to itself and edges with
    a null do not count, so a node with no other edge is not in the result.
    """
    a, b = edges.columns
    ordered = lambda df, x, y: df.where(F.col(x) != F.col(y)).select(F.greatest(x, y).alias("high"), F.least(x, y).alias("low"))
    links = stored(ordered(edges, a, b).distinct(), "links")
    state = _fingerprint(links)
    while True:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(links.select("low", "high"))
        # Stored, so that the join deals both sides out anew and Spark can split a node with many neighbours.
        least = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("least")), "least-neighbours")
        pulled = both.join(least, "node").select("other", "least").union(least.select("node", "least"))
        links = stored(ordered(pulled, "other", "least").distinct(), "links")
        before, state = state, _fingerprint(links)
        if state == before:
            roots = links.select("low", "low").distinct().toDF("node", "root")
            return links.select("high", "low").toDF("node", "root").union(roots)


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
