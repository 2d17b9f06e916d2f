"""Hard negatives: vectors of another label that are near an anchor, but less near than its positives.

Each positive of an anchor sets a window of scores to take negatives from, and
the windows overlap.  Their upper limits cut all scores into slots that don't.
One pass keeps the best rows of every slot; a window's best are then the first
ones from its own slot down.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from qualiscope.llm.storage import stored

# What one pass over the rows takes along: at most so many anchors, and so many bytes of them.
ANCHORS = 1 << 15
ANCHOR_BYTES = 1 << 26
# Anchors multiplied with a batch of rows at once.
TILE_ANCHORS = 256
# Rows per task at least.  Each task returns its best rows of every slot, so
# smaller ones would return more than they save.
TASK_ROWS = 8192

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max
BEST = "anchor_id long, slot int, score long, id long"


def whole_steps(lists: pa.Array, width: int, steps: int) -> np.ndarray:
    """Vectors as whole numbers of steps, rounded down."""
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * steps).reshape(len(lists), width)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered vectors, exact up to 64 bits."""
    largest = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * max(left.shape[1], 1)
    if largest < 2**53:
        return (left @ right.T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


@dataclass
class Anchors:
    """Some anchors of one width, the upper limits of their slots from high to low, and the best rows so far."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    limits: np.ndarray
    same_label: bool
    keep: int
    best: np.ndarray = field(init=False)  # columns: anchor, slot, score, id

    def __post_init__(self):
        self.best = np.zeros((0, 4), dtype=np.int64)
        self.floor = np.full(len(self.ids), LOWEST)

    def offer(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Take in what some rows add to the best of any slot."""
        found = [self.best]
        for at in range(0, len(self.ids), TILE_ANCHORS):
            tile = slice(at, at + TILE_ANCHORS)
            scores = products(self.vectors[tile], vectors)
            wanted = (self.labels[tile, None] == labels) == self.same_label
            wanted &= self.ids[tile, None] != ids
            low = np.where(wanted & (scores <= self.limits[tile, -1:]), scores, LOWEST)
            if len(ids) > self.keep:
                # What the lowest slot has enough better rows than can't be in any answer.
                least = np.partition(low, -self.keep, axis=1)[:, -self.keep]
                self.floor[tile] = np.maximum(self.floor[tile], least)
            wanted &= (scores >= self.floor[tile, None]) & (scores <= self.limits[tile, :1])
            anchor, row = np.nonzero(wanted)
            score = scores[anchor, row]
            slot = (self.limits[tile][anchor] >= score[:, None]).sum(axis=1) - 1
            found.append(self._cut(np.column_stack((anchor + at, slot, score, ids[row]))))
        self.best = self._cut(np.concatenate(found))

    def _cut(self, rows: np.ndarray) -> np.ndarray:
        """The first rows of each anchor and slot: highest scores, then smallest ids."""
        rows = rows[np.lexsort((rows[:, 3], -rows[:, 2], rows[:, 1], rows[:, 0]))]
        new = np.append(True, np.any(np.diff(rows[:, :2], axis=0), axis=1))[: len(rows)]
        begins = np.flatnonzero(new)
        place = np.arange(len(rows)) - np.repeat(begins, np.diff(np.append(begins, len(rows))))
        return rows[place < self.keep]


def best_in_slots(rows: DataFrame, asked: pa.Table, limits: dict[int, list[int]], steps: int, same_label: bool, keep: int) -> DataFrame:
    """The ``keep`` best rows of every anchor's slots: ``anchor_id``, ``slot``, ``score`` and ``id``.

    ``limits`` has each anchor's upper limits from high to low.
    """
    shared = rows.sparkSession.sparkContext.broadcast((asked, limits))

    def tile(asked: pa.Table, width: int, limits: dict[int, list[int]]) -> Anchors:
        ids = asked["id"].to_numpy()
        deepest = max(map(len, limits.values()), default=1)
        table = np.array([limits[i] + limits[i][-1:] * (deepest - len(limits[i])) for i in ids.tolist()], dtype=np.int64)
        vectors = whole_steps(asked["vector"].combine_chunks(), width, steps)
        return Anchors(ids, asked["label"].to_numpy(), vectors, table.reshape(len(ids), deepest), same_label, keep)

    def search(batches):
        asked, limits = shared.value
        asked = asked.filter(pc.is_in(asked["id"], pa.array(limits, pa.int64())))
        by_width: dict[int, Anchors] = {}
        for batch in batches:
            widths = pc.list_value_length(batch.column(2))
            for width in pc.unique(widths).to_pylist():
                if width not in by_width:
                    by_width[width] = tile(asked.filter(pc.equal(pc.list_value_length(asked["vector"]), width)), width, limits)
                part = batch.filter(pc.equal(widths, width))
                vectors = whole_steps(part.column(2), width, steps)
                by_width[width].offer(part.column(0).to_numpy(), part.column(1).to_numpy(), vectors)
        for anchors in by_width.values():
            anchor, slot, score, near = anchors.best.T
            columns = [pa.array(anchors.ids[anchor]), pa.array(slot.astype(np.int32)), pa.array(score), pa.array(near)]
            yield pa.RecordBatch.from_arrays(columns, names=["anchor_id", "slot", "score", "id"])

    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    found = rows.select("id", "label", "vector").mapInArrow(search, BEST)
    return found.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= keep).drop("place")


def _negatives_of(rows: DataFrame, asked: pa.Table, steps: int, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    """The negatives of some anchors."""
    every = {i: [HIGHEST] for i in asked["id"].to_pylist()}
    near = stored(best_in_slots(rows, asked, every, steps, True, positives), "hard-negatives-positives")
    near = near.filter("score >= 0")  # below 0 a window's upper limit is under its lower one
    limits: dict[int, set[int]] = {}
    for row in near.collect():
        limits.setdefault(row["anchor_id"], set()).add(high * row["score"] // 100)
    falling = {anchor: sorted(found, reverse=True) for anchor, found in limits.items()}
    best = best_in_slots(rows, asked, falling, steps, False, negatives)

    # An anchor has a few slots of a few rows each, in one falling list.
    ordered = best.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("fall"), "id"))).alias("best"))
    pairs = near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).join(ordered, "anchor_id")
    below = F.filter("best", lambda x: -100 * x["fall"] <= high * F.col("positive_score"))
    window = F.filter(F.slice(below, 1, negatives), lambda x: -100 * x["fall"] >= low * F.col("positive_score"))
    return pairs.select("anchor_id", "positive_id", "positive_score", F.posexplode(window).alias("place", "negative")).select(
        "anchor_id",
        "positive_id",
        (F.col("place") + 1).alias("rank"),
        F.col("negative.id").alias("negative_id"),
        "positive_score",
        (-F.col("negative.fall")).alias("negative_score"),
    )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    steps: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For every anchor and positive, the nearest vectors of other labels in the positive's window.

    Anchors are the rows for which ``is_anchor`` holds.  A component counts in
    whole steps of ``1 / steps``, rounded down, and a score is the inner
    product of two vectors in steps, so scores are exact and every tie is real.
    An anchor's positives are its ``positives`` best other rows of the same
    label.  A positive's window reaches from ``low`` to ``high`` percent of its
    score, and its first ``negatives`` rows of other labels are returned:
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Highest scores come first, ties
    go to the smaller id.

    Rows without id, label or vector and those with a null or non-finite
    component take no part.  Vectors of different length are never compared.
    Of rows that repeat an anchor's id one asks; a repeated row that is found
    counts as often as it occurs.  Scores beyond 64 bits are not supported.

    Every anchor meets every row, so the work grows with the product of their
    numbers.  The rows are read twice for every ``ANCHORS`` anchors and never
    shuffled; a task returns only its best rows of each slot.
    """
    label = F.col(label_col)
    label = label.cast("long") if vectors.schema[label_col].dataType.typeName() in ("integer", "long", "short", "byte") else F.when(label.isNotNull(), F.xxhash64(label))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), label.alias("label"), F.col(vector_col).alias("vector"), is_anchor.alias("asks"))
    rows = rows.filter("id is not null and label is not null and vector is not null")
    rows = rows.filter("forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    count, anchors, width = rows.agg(F.count(F.lit(1)), F.count_if("asks"), F.max(F.size("vector"))).first()
    rows = rows.coalesce(count // TASK_ROWS + 1)
    asking = rows.filter("asks").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    passes = anchors // min(ANCHORS, ANCHOR_BYTES // (8 * max(width or 0, 1)) + 1) + 1
    found = None
    for number in range(passes):
        asked = asking.filter(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).toArrow()
        part = _negatives_of(rows, asked, steps, positives, negatives, low, high)
        part = part if passes == 1 else stored(part, "hard-negatives")
        found = part if found is None else found.union(part)
    return found
