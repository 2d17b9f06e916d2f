"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualiscope.llm.storage import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Each linked node with the smallest node of its component: ``node``, ``root``.

    Alternates two rewirings until nothing changes: every node's larger
    neighbours are linked to its smallest neighbour, then its smaller ones are.
    Both keep components as they are and shorten them to stars in a number of
    rounds that grows with the logarithm of their size.  A node with very many
    links is never gathered: only its minimum is aggregated and joined back.
    """
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    edges = stored(edges.filter("node > root").distinct(), "components")
    state = _state(edges)
    while True:
        both = edges.union(edges.select("root", "node"))
        low = both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
        wide = both.join(low, "node").filter("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        wide = wide.filter("node > root").distinct()
        low = wide.groupBy("node").agg(F.min("root").alias("low"))
        near = wide.join(low, "node")
        near = near.select("node", F.col("low").alias("root")).union(near.select("root", "low")).filter("node > root")
        edges = stored(near.distinct(), "components")
        before, state = state, _state(edges)
        if state == before:
            return edges


def _state(edges: DataFrame) -> tuple:
    """Tells whether a round changed the links: their number and a hash over all of them."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first())
