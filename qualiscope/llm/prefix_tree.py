"""The tree of all beginnings that conversations share.

Conversations are sorted by their turns and cut into shards.  A node whose
conversations all lie in one shard is finished there, in one pass over the
sorted rows.  Only nodes on the path of a row at which shards were cut can have
conversations in several: these form the skeleton, a small tree that every
task knows.  Shards return what they have of it, and adding that up finishes
the skeleton.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from qualiscope.llm.numbering import number_rows
from qualiscope.llm.storage import stored

# Depths in one stretch.  A long conversation is one row per stretch, so no row
# grows without bound; each stretch has a tree of its own, below the node where
# it begins.
STRETCH = 64
# Rows per shard, as far as there are at most so many shards; and the rows that
# each cut is chosen from.
SHARD_ROWS = 20_000
SHARDS = 1024
CHOICE = 16
# Stretches of one conversation whose sums are taken together.
SPAN = 1024
# Conversations listed in one row of those that end at a node.
ENDS = 10_000

HEADER = 20  # bytes of a place before its turns: the stretch and what came before it
TURN = 16
EMPTY = bytes(16)

NODES = (
    "kind string, node binary, parent binary, stretch int, depth long, conv long, parent_conv long, n_convs long, "
    "n_children long, n_leaves long, saved long, words long, goes_on boolean, ids array<long>"
)
FIELDS = [f.split()[0] for f in NODES.split(", ")]


def _both(left: bytes, right: bytes) -> bytes:
    return (int.from_bytes(left) ^ int.from_bytes(right)).to_bytes(TURN)


def shared_length(left: bytes, right: bytes) -> int:
    """How many bytes two places have in common, counted in whole turns; 0 if they begin apart."""
    if left[:HEADER] != right[:HEADER]:
        return 0
    at, most = HEADER, min(len(left), len(right))
    while at < most and left[at : at + TURN] == right[at : at + TURN]:
        at += TURN
    return at


@dataclass
class Node:
    """A node while its rows are being read."""

    node: bytes
    parent: bytes
    stretch: int
    depth: int
    words: int
    skeleton: bool
    conv: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    goes_on: bool = False
    parent_conv: int | None = None
    ids: list[int] = field(default_factory=list)
    children: list[Node] = field(default_factory=list)

    def take(self, other: Node) -> None:
        """Add what a finished child holds."""
        self.conv = other.conv if self.conv is None else min(self.conv, other.conv)
        self.n_convs += other.n_convs
        self.n_children += 1
        self.n_leaves += other.n_leaves
        self.saved += other.saved

    def finish(self) -> None:
        self.n_leaves += not self.n_children and not self.goes_on
        self.saved += (self.n_convs - 1) * self.words

    def row(self, kind: str) -> dict:
        return {name: getattr(self, name, None) for name in FIELDS} | {"kind": kind, "ids": None}


def walk_shard(rows: Iterator[tuple], lower: bytes, upper: bytes) -> Iterator[dict]:
    """Nodes of a shard's sorted rows: finished ones, parts of the skeleton, and who ends where."""
    open_: list[Node] = []
    before = b""

    def close() -> Iterator[dict]:
        node = open_.pop()
        if node.ids:
            yield node.row("ends") | {"ids": node.ids}
        if node.skeleton:
            yield node.row("part")
            return
        node.finish()
        for child in node.children:
            child.parent_conv = node.conv
            yield child.row("node")
        above = open_[-1] if open_ else None
        if above is not None:
            above.take(node)
        if above is None or above.skeleton:
            yield node.row("node")
        else:
            above.children.append(node)

    for place, conv, words, root_words, root, last in rows:
        same = shared_length(before, place)
        while open_ and (not same or len(open_) > (same - HEADER) // TURN + 1):
            yield from close()
        cut = max(shared_length(lower, place), shared_length(upper, place))
        stretch = int.from_bytes(place[:4])
        if not open_:
            here = place[4:HEADER]
            open_.append(Node(here, _both(here, root or EMPTY), stretch, stretch * STRETCH, root_words, cut >= HEADER))
        for at in range(HEADER + TURN * (len(open_) - 1), len(place), TURN):
            above = open_[-1]
            here = _both(above.node, place[at : at + TURN])
            open_.append(Node(here, above.node, stretch, above.depth + 1, words[(at - HEADER) // TURN], cut >= at + TURN))
        top = open_[-1]
        top.n_convs += 1
        top.conv = conv if top.conv is None else min(top.conv, conv)
        top.goes_on |= not last
        if last:
            top.ids.append(conv)
            if len(top.ids) == ENDS:
                yield top.row("ends") | {"ids": top.ids}
                top.ids = []
        before = place
    while open_:
        yield from close()


def _hex(*columns: str):
    return F.concat(*[F.lpad(F.hex(c), F.lit(16), F.lit("0")) for c in columns])


def _stretches(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and stretch, with its ``place`` in the order of all."""
    numbered = number_rows(turns, "conv", ["turn", "one", "two"], "depth")
    numbered = numbered.select(
        "conv", "depth", "words", F.xxhash64("depth", "one", "two").alias("one"), F.xxhash64("two", "one", "depth").alias("two")
    )
    numbered = numbered.withColumn("stretch", F.floor(F.col("depth") / STRETCH).cast("int"))
    first = F.col("depth") % STRETCH == 0
    turn = F.when(~first, F.struct("depth", _hex("one", "two").alias("turn"), "words"))
    rows = numbered.groupBy("conv", "stretch").agg(
        F.array_sort(F.collect_list(turn)).alias("turns"),
        F.max(F.when(first, _hex("one", "two"))).alias("root"),
        F.max(F.when(first, F.col("words"))).alias("root_words"),
        *[F.bit_xor(c).alias(c) for c in ("one", "two")],
        *[F.bit_xor(F.when(first, F.col(c))).alias(f"root_{c}") for c in ("one", "two")],
    )
    # A conversation whose first stretch has no turns is in the table all the same.
    every = turns.select("conv") if conversations is None else conversations.select("conv").union(turns.select("conv"))
    lengths = numbered.groupBy("conv").agg(F.max("stretch").alias("final"))
    every = every.distinct().join(lengths, "conv", "left").select("conv", F.coalesce("final", F.lit(0)).alias("final"))
    silent = every.join(lengths, "conv", "left_anti").select("conv", F.lit(0).alias("stretch"))
    rows = rows.unionByName(silent, allowMissingColumns=True).join(every, "conv")
    rows = stored(rows, "prefix-tree-stretches")

    nothing = F.lit(0).cast("long")
    later = rows.filter("stretch > 0")
    if later.isEmpty():
        placed = rows.withColumns({"before_one": nothing, "before_two": nothing})
    else:
        slim = rows.filter("final > 0").select("conv", "stretch", "one", "two", *[F.coalesce(f"root_{c}", nothing).alias(f"root_{c}") for c in ("one", "two")])
        sums = _accumulated(slim, ["one", "two"], F.bit_xor, lambda a, b: a.bitwiseXOR(b), F.col("stretch"))
        sums = sums.select("conv", "stretch", *[F.col(f"sum_{c}").bitwiseXOR(F.col(f"root_{c}")).alias(f"before_{c}") for c in ("one", "two")])
        placed = rows.filter("stretch = 0").withColumns({"before_one": nothing, "before_two": nothing})
        placed = placed.unionByName(later.join(sums, ["conv", "stretch"]))
    said = F.coalesce("turns", F.array())
    path = F.array_join(F.transform("turns", lambda t: t["turn"]), "")
    header = F.concat(F.lpad(F.hex(F.col("stretch").cast("long")), F.lit(8), F.lit("0")), _hex("before_one", "before_two"))
    return placed.select(
        F.unhex(F.concat(header, F.coalesce(path, F.lit("")))).alias("place"),
        "conv",
        F.coalesce(F.transform("turns", lambda t: t["words"]), F.array().cast("array<long>")).alias("words"),
        F.coalesce("root_words", nothing).alias("root_words"),
        F.unhex("root").alias("root"),
        (F.col("stretch") == F.col("final")).alias("last"),
    )


def _accumulated(rows: DataFrame, columns: list[str], total, add, order) -> DataFrame:
    """Add to each stretch of a conversation the totals of those before it, as ``sum_`` columns.

    Sums are taken within spans of stretches and then over the spans, so no
    task has to hold all of a conversation.
    """
    zero = F.lit(0).cast("long")
    rows = rows.withColumn("span", F.floor(order / SPAN))
    inside = Window.partitionBy("conv", "span").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    outside = Window.partitionBy("conv").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy("conv", "span").agg(*[total(c).alias(c) for c in columns])
    spans = spans.select("conv", "span", *[F.coalesce(total(c).over(outside), zero).alias(f"span_{c}") for c in columns])
    rows = rows.select("*", *[F.coalesce(total(c).over(inside), zero).alias(f"own_{c}") for c in columns])
    return rows.join(spans, ["conv", "span"]).withColumns({f"sum_{c}": add(F.col(f"own_{c}"), F.col(f"span_{c}")) for c in columns})


def _cuts(rows: DataFrame) -> list[tuple[bytes, int]]:
    """Where to cut the sorted rows into shards: a place and a conversation each."""
    count = rows.count()
    shards = min(count // SHARD_ROWS + 1, SHARDS)
    if shards == 1:
        return []
    every = max(count // (shards * CHOICE), 1)
    some = rows.select("place", "conv").filter(F.pmod(F.xxhash64("conv", "place"), F.lit(every)) == 0)
    some = sorted((bytes(r["place"]), r["conv"]) for r in some.collect())
    return sorted({some[len(some) * i // shards] for i in range(1, shards)}) if some else []


def _finished_skeleton(parts: list) -> list[dict]:
    """The skeleton's nodes, each with all that lies below it in its stretch."""
    nodes = {bytes(p["node"]): p.asDict() for p in parts}
    for node in sorted(nodes.values(), key=lambda n: -n["depth"]):
        node["n_leaves"] += not node["n_children"] and not node["goes_on"]
        node["saved"] += (node["n_convs"] - 1) * node["words"]
        above = nodes.get(bytes(node["parent"])) if node["depth"] % STRETCH else None
        if above:
            above["conv"] = min(c for c in (above["conv"], node["conv"]) if c is not None)
            above["n_children"] += 1
            for name in ("n_convs", "n_leaves", "saved"):
                above[name] += node[name]
    for node in nodes.values():
        above = nodes.get(bytes(node["parent"])) if node["depth"] % STRETCH else None
        node["parent_conv"] = above["conv"] if above else None
    return list(nodes.values())


def _joined_stretches(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """Carry what lies in later stretches up to the nodes before them."""
    roots = nodes.filter(f"stretch > 0 and depth % {STRETCH} = 0")
    # Each stretch's sums count once, for the smallest conversation in it, and
    # so once for every node that this conversation passes before.
    sums = roots.select("conv", "stretch", "n_leaves", "saved")
    passed = rows.withColumn("stretch", F.conv(F.hex(F.substring("place", 1, 4)), 16, 10).cast("int"))
    long = passed.join(passed.filter("stretch > 0").select("conv").distinct(), "conv", "left_semi")
    own = long.select("conv", "stretch").join(sums, ["conv", "stretch"], "left").na.fill(0, ["n_leaves", "saved"])
    falling = F.lit(0) - F.col("stretch")
    later = _accumulated(own, ["n_leaves", "saved"], F.sum, lambda a, b: a + b, falling)
    later = later.filter("sum_n_leaves > 0 or sum_saved > 0").select("conv", "stretch", "sum_n_leaves", "sum_saved")

    def passes(batches):
        for batch in batches:
            for place, leaves, saved in zip(*(c.to_pylist() for c in batch.columns)):
                here, found = place[4:HEADER], [place[4:HEADER]]
                for at in range(HEADER, len(place), TURN):
                    here = _both(here, place[at : at + TURN])
                    found.append(here)
                columns = [pa.array(found, pa.binary()), pa.array([leaves] * len(found)), pa.array([saved] * len(found))]
                yield pa.RecordBatch.from_arrays(columns, names=["node", "more_leaves", "more_saved"])

    carried = long.join(later, ["conv", "stretch"]).select("place", "sum_n_leaves", "sum_saved")
    carried = carried.mapInArrow(passes, "node binary, more_leaves long, more_saved long").withColumn("more_children", F.lit(0))
    children = roots.select(F.col("parent").alias("node"), *[F.lit(0).alias(c) for c in ("more_leaves", "more_saved")], F.lit(1).alias("more_children"))
    more = carried.union(children).groupBy("node").agg(*[F.sum(f"more_{c}").alias(f"more_{c}") for c in ("leaves", "saved", "children")])
    found = nodes.join(more, "node", "left").na.fill(0, ["more_leaves", "more_saved", "more_children"])
    found = found.withColumns(
        {
            "n_leaves": F.col("n_leaves") + F.col("more_leaves"),
            "saved": F.col("saved") + F.col("more_saved"),
            "n_children": F.col("n_children") + F.col("more_children"),
        }
    )
    parents = nodes.filter("goes_on").select(F.col("node").alias("above"), F.col("conv").alias("above_conv"))
    cut = (F.col("stretch") > 0) & (F.col("depth") % STRETCH == 0)
    joined = found.join(parents, cut & (F.col("parent") == F.col("above")), "left")
    return joined.withColumn("parent_conv", F.coalesce("parent_conv", "above_conv")).select(*nodes.columns)


def prefix_tree(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """All distinct beginnings of the conversations, and which conversations end at each.

    A node at depth ``d`` is a sequence of the first ``d`` turns, by role and
    text; the root is empty.  The first table has per node:

    * ``node``: its key in both tables;
    * ``conv_id``: the smallest conversation that begins like this, and
      ``depth``; ``parent_conv_id``: that of the node above, null at the root;
    * ``n_convs``: the conversations that begin like this; ``n_children``;
    * ``n_leaves``: the nodes without children at or below it;
    * ``saved_tokens``: the words that needn't be processed again if shared
      beginnings are kept: over all nodes at or below it, the words of the
      node's last text for every conversation but one.

    The second table lists the conversations that end at a ``node`` by ascending
    id in ``ids``, in rows of up to 10,000, which ``part`` puts in order.

    Turns are ordered by number, nulls first; those with equal numbers keep a
    fixed order.  A null role or text is empty.  Repeated turns count as often
    as they occur.  ``conversations`` names further conversations, which have no
    turns if ``turns`` has none; they are members of the root.  Conversations without an id take no
    part.  Without any conversation there is no node.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    said = turns.select(
        F.col(conversation_col).cast("long").alias("conv"),
        F.col(turn_col).alias("turn"),
        F.xxhash64(role, text).alias("one"),
        F.xxhash64(text, F.lit(1), role).alias("two"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    ).filter("conv is not null")
    if conversations is not None:
        conversations = conversations.select(F.col(conversation_col).cast("long").alias("conv")).filter("conv is not null")
    rows = stored(_stretches(said, conversations), "prefix-tree-places")
    cuts = _cuts(rows)
    shared = rows.sparkSession.sparkContext.broadcast(cuts)

    def deal(batches):
        for batch in batches:
            pairs = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            shards = pa.array([bisect_right(shared.value, pair) for pair in pairs], pa.int32())
            yield pa.RecordBatch.from_arrays([shards, *batch.columns], names=["shard", *batch.schema.names])

    def walk(batches):
        cuts = [(b"", 0), *shared.value, (b"", 0)]
        held = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        row = next(held, None)
        out: list[dict] = []
        while row is not None:
            shard = row[0]

            def own():
                nonlocal row
                while row is not None and row[0] == shard:
                    yield row[1:]
                    row = next(held, None)

            for node in walk_shard(own(), cuts[shard][0], cuts[shard + 1][0]):
                out.append(node)
                if len(out) == ENDS:
                    yield pa.RecordBatch.from_pylist(out, schema=arrow)
                    out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=arrow)

    types = {"string": pa.string(), "binary": pa.binary(), "int": pa.int32(), "long": pa.int64(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64())}
    arrow = pa.schema([(name, types[kind]) for name, kind in (f.split() for f in NODES.split(", "))])
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    dealt = rows.mapInArrow(deal, f"shard int, {schema}").repartition(len(cuts) + 1, "shard")
    found = stored(dealt.sortWithinPartitions("shard", "place", "conv").mapInArrow(walk, NODES), "prefix-tree-nodes")

    # At most one path per cut.
    parts = found.filter("kind = 'part'").groupBy("node", "parent", "stretch", "depth").agg(
        F.min("conv").alias("conv"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")],
        F.max("words").alias("words"),
        F.max("goes_on").alias("goes_on"),
    )
    columns = ["node", "parent", "stretch", "depth", "conv", "parent_conv", "n_convs", "n_children", "n_leaves", "saved", "goes_on"]
    kinds = dict(f.split() for f in NODES.split(", "))
    skeleton = [[n[c] for c in columns] for n in _finished_skeleton(parts.collect())]
    skeleton = rows.sparkSession.createDataFrame(skeleton, ", ".join(f"{c} {kinds[c]}" for c in columns))
    above = skeleton.select(F.col("node").alias("parent"), F.col("conv").alias("above"))
    nodes = found.filter("kind = 'node'").select(*columns).join(F.broadcast(above), "parent", "left")
    nodes = nodes.withColumn("parent_conv", F.when(F.col("depth") % STRETCH > 0, F.coalesce("parent_conv", "above"))).select(*columns)
    nodes = nodes.union(skeleton)
    if not rows.filter("not last").isEmpty():
        nodes = _joined_stretches(stored(nodes, "prefix-tree-joined"), rows)
    nodes = nodes.select(
        "node",
        F.col("conv").alias(conversation_col),
        "depth",
        F.col("parent_conv").alias(f"parent_{conversation_col}"),
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_tokens"),
    )
    ends = found.filter("kind = 'ends'").select("node", F.col("ids")[0].alias("part"), "ids")
    return nodes, ends


def digest_ends(ends: DataFrame) -> DataFrame:
    """Per ``node`` the SHA-256 of its conversations' ids, ascending and joined by commas, as ``ends_sha256``.

    A node's lists are hashed one after the other and never held together.
    """

    def digest(batches):
        node, total, out = None, None, []
        for batch in batches:
            for here, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if here != node:
                    if total:
                        out.append((node, total.hexdigest()))
                    node, total = here, hashlib.sha256()
                else:
                    total.update(b",")
                total.update(",".join(map(str, ids)).encode())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["node", "ends_sha256"])
                out = []
        if total:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([total.hexdigest()])], names=["node", "ends_sha256"])

    ordered = ends.repartition("node").sortWithinPartitions("node", "part")
    return ordered.select("node", "ids").mapInArrow(digest, "node binary, ends_sha256 string")
