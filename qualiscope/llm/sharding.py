"""Assign documents to shards by descending a weighted tree of regions, racks and shards."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from qualiscope.llm.storage import stored

# Rows numbered together by one task.
SLOT_ROWS = 100_000


@dataclass(frozen=True)
class Leaf:
    """A shard with its place in the tree and its weight, the share of rows it should get."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 4, racks_per_region: int = 2) -> list[Leaf]:
    """Shards of equal weight, spread over racks and regions in order."""
    return [Leaf(s // (per_rack * racks_per_region), s // per_rack, s) for s in range(shards)]


def add_shard(tree: list[Leaf], weight: float = 1.0) -> list[Leaf]:
    """The tree with one more shard, which forms a rack and a region of its own.

    That way the new region takes rows only into the new shard, and no row
    moves between the others.  A shard added to a region that exists would also
    draw rows to its neighbours there.
    """
    new = Leaf(*(1 + max(getattr(leaf, level) for leaf in tree) for level in ("region", "rack", "shard")), weight)
    return [*tree, new]


def reweigh(tree: list[Leaf], shard: int, weight: float) -> list[Leaf]:
    """The tree with another weight for one shard.

    Only the shard's rack and region change in weight, so rows move only into
    them or only out of them, and within them; all other subtrees keep theirs.
    """
    return [replace(leaf, weight=weight) if leaf.shard == shard else leaf for leaf in tree]


def _children(tree: list[Leaf], parent: str | None, level: str) -> dict[int, dict[int, float]]:
    """For each node above ``level``: its children's summed weights."""
    found: dict[int, dict[int, float]] = {}
    for leaf in tree:
        if leaf.weight > 0:
            below = found.setdefault(getattr(leaf, parent) if parent else 0, {})
            node = getattr(leaf, level)
            below[node] = below.get(node, 0.0) + leaf.weight
    return found


def _draw(key: Column, level: str, node: Column, weight: Column) -> Column:
    """An exponential draw for a node: the least of several falls to each in proportion to its weight."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(level), node, key), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / weight


def _drawn(key: Column, level: str):
    return lambda c: F.struct(_draw(key, level, c["node"], c["weight"]).alias("draw"), c["node"].alias("node"))


def shard_of(key: Column, tree: list[Leaf]) -> Column:
    """The shard a key falls to: at each level the child with the least draw wins.

    A draw depends on the key, the node and its weight alone, so a change of
    weights can only move keys into or out of the subtrees where it happens.
    A null key is a key like any other.
    """
    found = F.lit(0)
    for parent, level in ((None, "region"), ("region", "rack"), ("rack", "shard")):
        nodes = _children(tree, parent, level)
        table = F.create_map(
            *[
                x
                for above, below in sorted(nodes.items())
                for x in (F.lit(above), F.array(*[F.struct(F.lit(n).alias("node"), F.lit(w).alias("weight")) for n, w in sorted(below.items())]))
            ]
        )
        found = F.array_min(F.transform(table[found], _drawn(key, level)))["node"]
    return found


def assign_shards(docs: DataFrame, tree: list[Leaf], grown: list[Leaf], *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every document its shard and a place in it.

    Returns per document: its id, ``size`` (UTF-8 bytes of the text plus 16),
    ``text_crc32``, ``shard``, ``slot`` (its number in the shard, without gaps
    from 0, in no particular order) and ``grown_shard``, where it would be in
    the tree ``grown``.  A null text has no bytes.  Rows with equal ids share a
    shard but have slots of their own.  Raises if a tree has no shard of
    positive weight.
    """
    if not all(any(leaf.weight > 0 for leaf in t) for t in (tree, grown)):
        raise ValueError("a tree needs a shard of positive weight")
    text = F.encode(F.coalesce(F.col(text_col).cast("string"), F.lit("")), "UTF-8")
    placed = docs.select(
        F.col(id_col).alias("doc"),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_of(F.col(id_col).cast("string"), tree).alias("shard"),
        shard_of(F.col(id_col).cast("string"), grown).alias("grown_shard"),
    )
    placed = stored(placed, "sharding")
    # A shard's rows are numbered in bounded lots, each from where the lot
    # before it ends: no task ever sorts a whole shard.
    lots = placed.count() // SLOT_ROWS + 1
    placed = placed.withColumn("lot", F.pmod(F.xxhash64("doc", "text_crc32", F.rand(seed=1)), F.lit(lots)))
    placed = stored(placed, "sharding-lots")
    before = Window.partitionBy("shard").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "lot").agg(F.count(F.lit(1)).alias("rows"))
    starts = starts.select("shard", "lot", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    number = F.row_number().over(Window.partitionBy("shard", "lot").orderBy("doc", "text_crc32"))
    return placed.withColumn("number", number).join(starts, ["shard", "lot"]).select(
        F.col("doc").alias(id_col), "size", "text_crc32", "shard", (F.col("first") + F.col("number") - 1).alias("slot"), "grown_shard"
    )
