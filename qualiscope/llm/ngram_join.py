"""Near-duplicate documents by a similarity join on word n-grams.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  The join finds every link: parity sketches bring together all pairs
that can link, and their shingle sets decide.

A parity sketch is a row of bits in which every shingle flips one.  Shingles
that two sets share flip the same bits in both, so the sketches differ in no
more bits than there are shingles in only one of the sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from qualiscope.llm.batches import portions, runs
from qualiscope.llm.components import connected_components
from qualiscope.llm.storage import stored
from qualiscope.llm.words import BLANK_SEPARATED, hash_words, mix

_STEP = np.uint64(0xD6E8FEB86659FD93)

# Rows that a task compares with each other at once: at most so many sets, and
# so many shingles in them.  Larger groups are cut into tiles.
TILE_SETS = 1000
TILE_SHINGLES = 2_000_000

# Cells of a 0/1 matrix of sets and shingles, and rows of a tile's results that are computed
# at once.  They only bound the scratch arrays.
MATRIX_CELLS = 1 << 21
ROWS_AT_ONCE = 256

# Sets that may link through others are compared all with all up to this many
# parts of a tile's size, beyond that only where they share a sketch block.
WHOLE_PARTS = 16

# Bits of a sketch block by which sets meet, and of the short sketches compared in a tile.
# A block may hold one shingle only, so it has far more bits than there are documents, or
# unrelated ones would meet; only the flipped bits are ever held.
BLOCK_BITS = 1 << 60
TILE_BITS = 1024

# Sets held by more documents than this are sent to every task at the end, and
# so are at most that many of them; the rest are joined by a shuffle.
COMMON_SETS = 10_000
COMMON_ROWS = 1000

# Up to this many ids are sent to every task to pick out the texts to compare;
# more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


@dataclass(frozen=True)
class Threshold:
    """Least Jaccard similarity of a link, as the fraction ``part / whole``."""

    part: int
    whole: int = 100

    def largest_partner(self, size):
        """The most shingles that a set linked with one of ``size`` can have."""
        return size * self.whole // self.part

    def largest_difference(self, sizes):
        """The most shingles in just one of two linked sets that have ``sizes`` together."""
        return (self.whole - self.part) * sizes // (self.whole + self.part)

    def bands(self, largest: int) -> np.ndarray:
        """First size of each size band: partners lie in the same band or in neighbouring ones."""
        starts = [1]
        while starts[-1] <= self.largest_partner(largest):
            starts.append(self.largest_partner(starts[-1]) + 1)
        starts.append(self.largest_partner(starts[-1]) + 1)
        return np.array(starts)


def shingle_sets(column: pa.Array, size: int, table: np.ndarray = BLANK_SEPARATED) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``size`` words, as sorted 64-bit hashes, and each text's first one.

    A text of fewer words is one shingle; one without words has none.
    """
    words, first = hash_words(column, table)
    count = max(0, len(words) - size + 1)
    shingles = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        shingles *= _STEP
        shingles += words[k : k + count]
    shingles = mix(shingles)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            own = np.sort(shingles[a : b - size + 1])
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        elif b > a:
            whole = np.array([b - a], dtype=np.uint64)
            for word in words[a:b]:
                whole = whole * _STEP + word
            sets.append(mix(whole))
        else:
            sets.append(words[:0])
    ends = np.cumsum([0, *map(len, sets)])
    return np.concatenate([*sets, words[:0]]), ends


def set_ids(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number per set; equal sets have equal numbers."""
    sums = np.zeros(len(shingles) + 1, dtype=np.uint64)
    np.cumsum(mix(shingles), out=sums[1:])
    sums = sums[first]
    return mix(sums[1:] - sums[:-1]).view(np.int64)


def sketch_blocks(shingles: np.ndarray, first: np.ndarray, threshold: Threshold, load: int, neighbour: int):
    """Blocks of many sets' parity sketches: their keys, the set of each, and how many each set may leave out.

    All sets of a size band have sketches of the same number of blocks, for
    about ``load`` shingles each, and ``BLOCK_BITS`` bits a block.  Blocks with
    the same bits have the same key.  Two sets that link differ in ``d`` bits
    at most, by their largest difference, and so agree in all blocks but ``d``.
    A set is sketched for its own band (``neighbour`` 0) and for partners of
    the next (1).
    """
    sizes = np.diff(first)
    used = np.flatnonzero(sizes)
    if not len(used):
        return shingles[:0], used, used
    starts = threshold.bands(int(sizes.max()))
    band = np.searchsorted(starts, sizes[used], side="right") - 1 + neighbour
    largest = starts[band + 1] - 1
    partner = np.minimum(largest, threshold.largest_partner(sizes[used]))
    reached = partner >= starts[band]
    used, band, largest, partner = used[reached], band[reached], largest[reached], partner[reached]
    blocks = np.maximum(threshold.largest_difference(2 * largest) + 1, largest // load)
    spare = blocks - threshold.largest_difference(sizes[used] + partner) - 1

    ends = np.cumsum(blocks)
    offset = np.zeros(len(sizes), dtype=np.int64)
    offset[used] = ends - blocks
    width = np.zeros(len(sizes), dtype=np.uint64)
    width[used] = blocks
    of = np.repeat(np.arange(len(sizes)), sizes)
    if len(used) < len(sizes):
        mine = width[of] > 0
        shingles, of = shingles[mine], of[mine]
    # Sorted shingles fall into blocks in order, so a block is a run.
    block = (((shingles >> np.uint64(32)) * width[of]) >> np.uint64(32)).view(np.int64) + offset[of]
    begins = np.flatnonzero(np.diff(block, prepend=-1))
    content = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint64)
    if len(begins):
        # A bit flipped twice is as it was, and so is the sum of its numbers without carry.
        content[block[begins]] = np.bitwise_xor.reduceat(mix(shingles % np.uint64(BLOCK_BITS) + np.uint64(1)), begins)
    place = np.arange(len(content)) - np.repeat(ends - blocks, blocks)
    keys = mix(content + mix((place + (np.repeat(band, blocks) << 40)).view(np.uint64)))
    return keys, np.repeat(used, blocks), np.repeat(spare, blocks)


def parity_sketches(shingles: np.ndarray, first: np.ndarray, bits: int = TILE_BITS) -> np.ndarray:
    """A short parity sketch of every set, as rows of 64-bit words."""
    sketches = np.zeros((len(first) - 1, bits // 64), dtype=np.uint64)
    for row in range(0, len(sketches), ROWS_AT_ONCE):
        begins = first[row : row + ROWS_AT_ONCE + 1]
        of, own = np.repeat(np.arange(len(begins) - 1), np.diff(begins)), shingles[begins[0] : begins[-1]]
        flips = np.bincount(of * bits + (own % np.uint64(bits)).astype(np.int64), minlength=(len(begins) - 1) * bits)
        flips = (flips & 1).astype(np.uint8).reshape(-1, bits)
        sketches[row : row + ROWS_AT_ONCE] = np.packbits(flips, axis=1).view(np.uint64)
    return sketches


def may_link(shingles: np.ndarray, first: np.ndarray, threshold: Threshold) -> np.ndarray:
    """Which sets have another one that they can link with, by the Hamming distance of their sketches."""
    sizes, sketches = np.diff(first), parity_sketches(shingles, first)
    found = np.zeros(len(sizes), dtype=bool)
    for number in range(len(sizes)):
        apart = np.bitwise_count(sketches ^ sketches[number]).sum(axis=1, dtype=np.int64)
        near = apart <= threshold.largest_difference(sizes + sizes[number])
        near[number] = False
        found[number] = near.any()
    return found


def linked_in(shingles: np.ndarray, first: np.ndarray, threshold: Threshold) -> Iterator[tuple[int, int]]:
    """Compare some sets, all with all, and yield links that join each cluster of linked sets."""
    left = may_link(shingles, first, threshold)
    if not left.all():
        number = np.flatnonzero(left)
        if len(number):
            shingles = shingles[np.repeat(left, np.diff(first))]
            for a, b in _linked(shingles, np.append(0, np.cumsum(np.diff(first)[left])), threshold):
                yield int(number[a]), int(number[b])
        return
    yield from _linked(shingles, first, threshold)


def _linked(shingles: np.ndarray, first: np.ndarray, threshold: Threshold) -> Iterator[tuple[int, int]]:
    sizes = np.diff(first)
    count = len(sizes)
    owner = np.repeat(np.arange(count), sizes)
    order = np.argsort(shingles, kind="stable")
    ordered, owner = shingles[order], owner[order]
    fresh = np.append(True, ordered[1:] != ordered[:-1])
    column = np.cumsum(fresh) - 1
    shared = np.bincount(column) > 1
    keep = shared[column]
    owner, column = owner[keep], (np.cumsum(shared) - 1)[column[keep]]
    # Counts of common shingles, as products of 0/1 matrices: exact in float32 below 2**24.
    common = np.zeros((count, count), dtype=np.int32)
    columns = int(column[-1]) + 1 if len(column) else 0
    wide = min(columns, MATRIX_CELLS // count + 1)
    for start in range(0, columns, max(wide, 1)):
        a, b = np.searchsorted(column, (start, start + wide))
        has = np.zeros((count, wide), dtype=np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        for row in range(0, count, ROWS_AT_ONCE):
            common[row : row + ROWS_AT_ONCE] += (has[row : row + ROWS_AT_ONCE] @ has.T).astype(np.int32)
    links = np.zeros((count, count), dtype=bool)
    for row in range(0, count, ROWS_AT_ONCE):
        some, both = slice(row, row + ROWS_AT_ONCE), common[row : row + ROWS_AT_ONCE].astype(np.int64)
        links[some] = threshold.whole * both >= threshold.part * (sizes[some, None] + sizes - both)
    np.fill_diagonal(links, False)
    waiting = links.any(axis=1)
    while waiting.any():
        root = int(np.argmax(waiting))
        waiting[root] = False
        front = np.array([root])
        while len(front):
            front = np.flatnonzero(links[front].any(axis=0) & waiting)
            waiting[front] = False
            for other in front.tolist():
                yield root, other


def shingle_classes(docs: DataFrame, *, id_col: str, text_col: str, size: int) -> DataFrame:
    """Per document: id, ``n_shingles`` and ``set_id``, equal for documents with equal shingle sets."""

    def sets(batches):
        for batch in portions(batches, text=1):
            shingles, first = shingle_sets(batch.column(1), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(first)), pa.array(set_ids(shingles, first))],
                names=["doc", "n_shingles", "set_id"],
            )

    narrow = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    kind = narrow.schema["doc"].dataType.simpleString()
    return narrow.mapInArrow(sets, f"doc {kind}, n_shingles long, set_id long")


def sketch_texts(batches: Iterator[pa.RecordBatch], size: int, threshold: Threshold, load: int) -> Iterator[pa.RecordBatch]:
    """The sketch blocks of a stream of texts: ``key``, ``set_id``, and ``slack``, which is how many
    blocks the set may leave out, doubled, and 1 more in the sketch for the next size band.
    """
    seen: set[int] = set()
    for batch in portions(batches, text=0):
        shingles, first = shingle_sets(batch.column(0), size)
        ids = set_ids(shingles, first)
        # Copies meet by their set id; one sketch for all copies in a task will do.
        fresh = np.array([i not in seen and not seen.add(i) for i in ids.tolist()], dtype=bool)
        shingles = shingles[np.repeat(fresh, np.diff(first))]
        first, ids = np.append(0, np.cumsum(np.diff(first)[fresh])), ids[fresh]
        for neighbour in (0, 1):
            keys, of, spare = sketch_blocks(shingles, first, threshold, load, neighbour)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(ids[of]), pa.array(2 * spare + neighbour)],
                names=["key", "set_id", "slack"],
            )


def candidate_groups(docs: DataFrame, *, text_col: str, size: int, threshold: Threshold, load: int) -> DataFrame:
    """Groups of shingle sets such that any two sets that link meet in one: ``group``, ``set_id``.

    Sets meet on equal sketch blocks.  Each may leave out some, and leaves out
    those that most sets have.  As that order is the same for all, the rarest
    block on which a linked pair agrees is left out by neither.  What unrelated
    documents share - boilerplate, quoted passages - so drops out, unless it
    fills a document.
    """

    texts = docs.select(F.col(text_col).cast("string").alias("text")).filter("text is not null")
    rows = texts.mapInArrow(
        lambda batches: sketch_texts(batches, size, threshold, load), "key long, set_id long, slack long"
    )
    by_key = Window.partitionBy("key")
    shared = rows.withColumn("sets", F.count(F.lit(1)).over(by_key)).filter("sets > 1")
    # The slack also tells apart a set's sketches for its own band and the next.
    common_first = Window.partitionBy("set_id", "slack").orderBy(F.desc("sets"), "key")
    kept = (
        shared.dropDuplicates(["set_id", "slack", "key"])
        .withColumn("place", F.row_number().over(common_first))
        .filter("place > shiftright(slack, 1)")
        .select("key", "set_id")
    )
    # Groups with the same members become one.
    members = kept.withColumn("group", F.bit_xor(F.xxhash64("set_id")).over(by_key))
    members = members.withColumn("sets", F.count(F.lit(1)).over(by_key)).filter("sets > 1")
    return members.select("group", "set_id").distinct()


def with_tiles(sets: DataFrame, group: str) -> DataFrame:
    """Add ``tiles``: how many parts of a tile's size the sets of each group make.

    Totals are summed in each task first and joined back, so no group has to
    be gathered in one task to be measured.
    """
    shingles, count = F.sum("n_shingles") / F.lit(TILE_SHINGLES), F.count(F.lit(1)) / F.lit(TILE_SETS)
    tiles = F.greatest(F.ceil(shingles), F.ceil(count)).cast("int").alias("tiles")
    return sets.join(sets.groupBy(group).agg(tiles), group)


def merge_groups(groups: DataFrame) -> DataFrame:
    """Join groups that overlap, unless that makes them too large.

    The sketches of near copies meet in many groups with about the same
    members.  Merged, each set is sent to one comparison instead of many.
    Takes and returns ``group``, ``set_id`` and ``n_shingles``.
    """
    first = groups.groupBy("group").agg(F.min("set_id").alias("first"))
    roots = connected_components(groups.join(first, "group"), "set_id", "first")
    sets = groups.select("set_id", "n_shingles").distinct()
    sets = sets.join(roots, F.col("set_id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "set_id"))
    sets = with_tiles(stored(sets.select("set_id", "n_shingles", "root"), "ngram-join-families"), "root")
    whole = sets.filter(F.col("tiles") <= WHOLE_PARTS).select(F.col("root").alias("group"), "set_id", "n_shingles")
    large = sets.filter(F.col("tiles") > WHOLE_PARTS).select("set_id")
    return whole.union(groups.join(large, "set_id").select("group", "set_id", "n_shingles"))


def set_links(docs: DataFrame, classes: DataFrame, groups: DataFrame, *, id_col, text_col, size, threshold) -> DataFrame:
    """Links ``a``, ``b`` between set ids that connect what the threshold links."""
    chosen = classes.groupBy("set_id").agg(F.min("doc").alias("doc"), F.max("n_shingles").alias("n_shingles"))
    chosen = stored(chosen.join(groups.select("set_id").distinct(), "set_id"), "ngram-join-sets")
    ids = chosen.select("doc", "set_id")
    if chosen.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    texts = texts.filter("text is not null").join(ids, "doc").select("set_id", "text")

    def sets(batches):
        for batch in portions(batches, text=1):
            shingles, first = shingle_sets(batch.column(1), size)
            lists = pa.LargeListArray.from_arrays(first, pa.array(shingles.view(np.int64)))
            found = pa.RecordBatch.from_arrays([batch.column(0), lists.cast(pa.list_(pa.int64()))], names=["set_id", "shingles"])
            # Another text may have the same document id.
            yield found.filter(pa.array(set_ids(shingles, first) == batch.column(0).to_numpy()))

    shingled = texts.mapInArrow(sets, "set_id long, shingles array<long>").dropDuplicates(["set_id"])

    tiled = merge_groups(stored(groups.join(chosen.select("set_id", "n_shingles"), "set_id"), "ngram-join-groups"))
    tiled = with_tiles(tiled, "group")
    tiled = tiled.withColumn("part", F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("tiles")).cast("int"))
    # A large group's parts are compared two by two, each pair of parts in a tile of its own.
    other = F.explode(F.expr("filter(sequence(0, tiles - 1), x -> tiles = 1 or x != part)"))
    tiled = tiled.withColumn("other", other).select(
        F.xxhash64("group", F.least("part", "other"), F.greatest("part", "other")).alias("tile"), "set_id"
    )

    def compare(batches):
        for tile in runs(batches, "tile"):
            ids = tile["set_id"].to_numpy()
            lists = tile["shingles"].combine_chunks()
            lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
            first = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))
            pairs = list(linked_in(lists.flatten().to_numpy(), first, threshold))
            if pairs:
                a, b = np.array(pairs).T
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    return (
        tiled.join(shingled, "set_id")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(compare, "a long, b long")
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 5,
    similarity: Threshold = Threshold(80),
    load: int = 5,
) -> DataFrame:
    """Group documents connected by links of at least the given Jaccard similarity.

    Words are what white space separates, with A-Z lower-cased; a document's
    set holds its distinct runs of ``size`` words.  Returns one row per
    document: its id, ``n_shingles`` and ``component_id``, the smallest id
    reachable by links (itself included).

    Texts of fewer words count as one shingle.  Null, empty and blank texts
    have no shingles and link with nothing.  Rows with equal texts link, also
    if their ids are equal.  Other columns are ignored.  An empty table gives
    an empty result.
    """
    options = {"id_col": id_col, "text_col": text_col, "size": size}
    classes = stored(shingle_classes(docs, **options), "ngram-join-classes")
    groups = candidate_groups(docs, text_col=text_col, size=size, threshold=similarity, load=load)
    groups = stored(groups, "ngram-join-groups")
    links = set_links(docs, classes, groups, threshold=similarity, **options)
    roots = connected_components(links, "a", "b")  # node, root
    sets = classes.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc").alias("doc"), F.count(F.lit(1)).alias("rows"))
    sets = sets.join(roots, F.col("set_id") == F.col("node"), "left").withColumn("cluster", F.coalesce("root", "set_id"))
    first = sets.groupBy("cluster").agg(F.min("doc").alias("component_id"))
    named = stored(sets.join(first, "cluster").select("set_id", "rows", "component_id"), "ngram-join-components")
    # A text with very many copies is looked up where its rows are, not gathered in one task.
    common = F.col("rows") > max(COMMON_ROWS, classes.count() // COMMON_SETS)
    often = F.broadcast(named.filter(common).drop("rows"))
    found = classes.filter("n_shingles > 0")
    return (
        found.join(often, "set_id")
        .unionByName(found.join(often, "set_id", "left_anti").join(named.filter(~common).drop("rows"), "set_id"))
        .unionByName(classes.filter("n_shingles = 0").withColumn("component_id", F.col("doc")))
        .select(F.col("doc").alias(id_col), "n_shingles", "component_id")
    )


def keep_one_per_group(docs: DataFrame, groups: DataFrame, *, id_col: str = "doc_id") -> DataFrame:
    """The documents without those that have a near-duplicate with a smaller id.

    ``groups`` is the result of ``near_duplicate_groups``.  Rows with equal ids
    are one document, and stay or go together; rows without an id stay.
    """
    extra = groups.filter(F.col("component_id") != F.col(id_col)).select(F.col(id_col).alias("extra")).distinct()
    extra = stored(extra, "near-duplicates")
    if extra.count() <= BROADCAST_IDS:
        extra = F.broadcast(extra)
    return docs.join(extra, docs[id_col] == extra["extra"], "left_anti")
