"""Hard negatives, against a search of all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from qualiscope.llm import negatives


def brute_force(rows, anchors, positives, count, low, high, steps):
    rows = [(i, y, v) for i, y, v in rows if i is not None and y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    whole = {i: [math.floor(steps * x) for x in v] for i, _, v in rows}
    found = []
    for anchor, label, vector in rows:
        if anchor not in anchors:
            continue
        others = [(-sum(a * b for a, b in zip(whole[anchor], whole[i])), i, y) for i, y, v in rows if i != anchor and len(v) == len(vector)]
        others.sort()
        for score, positive, _ in [o for o in others if o[2] == label][:positives]:
            window = [o for o in others if o[2] != label and low * -score <= 100 * -o[0] <= high * -score]
            found += [(anchor, positive, r, o[1], -score, -o[0]) for r, o in enumerate(window[:count], 1)]
    return sorted(found)


def made_up(seed, count, labels=4, width=6):
    random.seed(seed)
    rows = []
    for number in range(count):
        # Few different components, so many scores are equal; some rows repeat a vector.
        vector = rows[number // 2][2] if rows and random.random() < 0.3 else [random.randrange(-3, 9) / 8 for _ in range(width)]
        rows.append((number, random.randrange(labels), vector))
    return rows


SCHEMA = "vec_id long, label int, embedding array<float>, anchor_id string, score int"


@pytest.mark.parametrize("seed,limits", [(1, {}), (2, {"TASK_ROWS": 40}), (3, {"ANCHORS": 7, "TILE_ANCHORS": 2})])
def test_equals_a_search_of_all_pairs(spark, monkeypatch, seed, limits):
    for name, value in limits.items():
        monkeypatch.setattr(negatives, name, value)
    rows = made_up(seed, 300)
    rows += [(300, None, [1.0] * 6), (301, 1, None), (302, 1, [1.0, None] * 3), (303, 1, [float("nan")] * 6), (304, 2, [float("inf")] * 6)]
    rows += [(None, 1, [1.0] * 6), (305, 1, [0.5] * 3), (310, 2, [0.4] * 3), (311, 1, [0.6] * 3), (320, 3, []), (330, 3, [0.0] * 6)]
    table = spark.createDataFrame([(*r, "clash", 0) for r in rows], SCHEMA).repartition(5)
    found = negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    expected = brute_force(rows, {r[0] for r in rows if r[0] is not None and r[0] % 10 == 0}, 3, 4, 30, 90, 256)
    assert sorted(map(tuple, found.collect())) == expected
    assert len(expected) > 100


def test_one_vector_held_by_most_rows(spark):
    rows = [(i, i % 2, [1.0, 0.5] if i % 3 else [0.4, 0.4]) for i in range(400)]
    table = spark.createDataFrame([(*r, "clash", 0) for r in rows], SCHEMA)
    found = negatives.mine_hard_negatives(table, F.col("vec_id") < 4)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, range(4), 5, 10, 30, 90, 256)


def test_nothing_to_search(spark):
    table = spark.createDataFrame([(1, 1, [1.0], "clash", 0)], SCHEMA)
    for rows in (table, table.filter("vec_id < 0")):
        found = negatives.mine_hard_negatives(rows, F.lit(True))
        assert found.collect() == []
        assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def test_large_components_are_multiplied_exactly(spark):
    rows = [(1, 1, [2.0**20, 1.0]), (2, 1, [2.0**20, 3.0]), (3, 2, [2.0**19, 5.0]), (4, 2, [2.0**19, 7.0])]
    table = spark.createDataFrame([(*r, "clash", 0) for r in rows], SCHEMA)
    found = negatives.mine_hard_negatives(table, F.col("vec_id") == 1)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, {1}, 5, 10, 30, 90, 256)
