"""Nearest neighbours by inner product, as a join of vector blocks.

Products of int8 copies tell within a known error how near two vectors are.
Only pairs that this leaves in the running are computed in full precision.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualiscope.llm.batches import runs
from qualiscope.llm.storage import stored

QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 8192
# Rows of a tile whose products are held at once.
TILE_ROWS = 256
# Sums of so many int8 products are exact in float32.
EXACT_WIDTH = 1024


class Quantised:
    """Vectors as int8 steps of a scale per vector, with what that loses."""

    def __init__(self, vectors: np.ndarray):
        self.scale = np.abs(vectors).max(axis=1) / 127
        self.steps = np.rint(vectors / self.scale[:, None]).astype(np.int8)
        rounded = self.steps * self.scale[:, None]
        self.lost = np.linalg.norm(vectors - rounded, axis=1)
        self.norm = np.linalg.norm(vectors, axis=1)
        self.rounded_norm = np.linalg.norm(rounded, axis=1)

    def products(self, rows: slice, other: Quantised) -> tuple[np.ndarray, np.ndarray]:
        """Inner products of the int8 copies with ``other``'s, and the most that each can be off."""
        total = np.zeros((len(self.scale[rows]), len(other.scale)))
        for at in range(0, self.steps.shape[1], EXACT_WIDTH):
            part = slice(at, at + EXACT_WIDTH)
            total += self.steps[rows, part].astype(np.float32) @ other.steps[:, part].astype(np.float32).T
        total *= self.scale[rows, None] * other.scale
        # <x, y> - <x', y'> = <x - x', y> + <x', y - y'>, each at most the product of its norms.
        error = self.lost[rows, None] * other.norm + self.rounded_norm[rows, None] * other.lost
        return total, error * (1 + 1e-9) + 1e-12 * self.norm[rows, None] * other.norm


def nearest_in_tile(query_ids, queries, ids, vectors, k: int):
    """Each query's ``k`` nearest vectors of a block: yields query, id and score."""
    coarse, blocks = Quantised(queries), Quantised(vectors)
    for at in range(0, len(queries), TILE_ROWS):
        rows = slice(at, at + TILE_ROWS)
        product, error = coarse.products(rows, blocks)
        own = query_ids[rows, None] == ids
        least = np.where(own, -np.inf, product - error)
        most = np.where(own, -np.inf, product + error)
        floor = np.partition(least, -k, axis=1)[:, -k] if least.shape[1] > k else np.full(len(least), -np.inf)
        for row, reached in enumerate(most >= floor[:, None]):
            left = np.flatnonzero(reached & ~own[row])
            scores = (vectors[left] * queries[at + row]).sum(axis=1)
            for score, near in heapq.nsmallest(k, zip((-scores).tolist(), ids[left].tolist())):
                yield int(query_ids[at + row]), near, -score


def _matrix(table: pa.Table) -> np.ndarray:
    lists = pa.concat_arrays(table["vector"].chunks)
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(table), -1)


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, *, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Each query's ``k`` nearest other vectors by inner product, exactly.

    Queries are the rows for which ``is_query`` holds; candidates are all rows
    but those with the query's own id.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, nearest first, ties to the smaller id.  A query
    with fewer candidates gets them all.

    Vectors that are null, empty or zero, or hold a null or non-finite
    component take no part, nor do rows without an id.  Vectors of different
    length are never compared.  Every query meets every candidate, block by
    block, so the work grows with the product of their numbers.
    """
    usable = "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x != 0)"
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
    rows = rows.filter("id is not null and vector is not null").filter(usable).withColumn("width", F.size("vector"))
    count, queries = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    across, down = count // CANDIDATE_BLOCK + 1, queries // QUERY_BLOCK + 1

    def block(salt: int, blocks: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    asked = rows.filter("asks").withColumn("down", block(1, down)).withColumn("across", every(across))
    offered = rows.withColumn("across", block(2, across)).withColumn("down", every(down))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            found = list(nearest_in_tile(left["id"].to_numpy(), _matrix(left), right["id"].to_numpy(), _matrix(right), k))
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    tile = ("width", "down", "across")
    near = asked.select(*tile, "id", "vector").groupBy(*tile).cogroup(offered.select(*tile, "id", "vector").groupBy(*tile))
    near = stored(near.applyInArrow(compare, "query_id long, vec_id long, score double"), "nearest-in-tiles")

    def merge(batches):
        for table in runs(batches, "query_id"):
            pairs = zip((-table["score"].to_numpy()).tolist(), table["vec_id"].to_pylist())
            best = heapq.nsmallest(k, pairs)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([table["query_id"][0].as_py()] * len(best)),
                    pa.array(range(1, len(best) + 1), pa.int32()),
                    pa.array([i for _, i in best]),
                    pa.array([-s for s, _ in best]),
                ],
                names=["query_id", "rank", "vec_id", "score"],
            )

    return (
        near.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge, "query_id long, rank int, vec_id long, score double")
    )
