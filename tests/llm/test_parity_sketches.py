"""Parity sketches: what they say about two sets' difference, and the memory they take."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from qualiscope.llm import ngram_join


def as_sets(sets):
    return np.concatenate([np.array(sorted(s), dtype=np.uint64) for s in sets]), np.cumsum([0, *map(len, sets)])


def made_up(seed, count=40):
    random = np.random.default_rng(seed)
    sets = [set(random.integers(0, 1 << 63, random.integers(1, 300)).tolist())]
    while len(sets) < count:
        old = list(sets[random.integers(len(sets))])
        kept = set(old[random.integers(0, len(old) // 5 + 1) :])
        sets.append(kept | set(random.integers(0, 1 << 63, random.integers(0, 20)).tolist()))
    return [s for s in sets if s]


@pytest.mark.parametrize("seed,bits", [(1, 64), (2, 1024)])
def test_distance_never_exceeds_the_difference(seed, bits):
    sets = made_up(seed)
    sketches = ngram_join.parity_sketches(*as_sets(sets), bits)
    for a, left in enumerate(sets):
        for b, right in enumerate(sets):
            apart = int(np.bitwise_count(sketches[a] ^ sketches[b]).sum())
            assert apart <= len(left ^ right) and apart % 2 == len(left ^ right) % 2


@pytest.mark.parametrize("part", [50, 80, 85])
def test_linked_sets_share_a_block_that_neither_leaves_out(part):
    sets, threshold = made_up(part), ngram_join.Threshold(part)
    shingles, first = as_sets(sets)
    blocks = [ngram_join.sketch_blocks(shingles, first, threshold, 5, n) for n in (0, 1)]
    keys = [{} for _ in sets]
    for found, of, spare in blocks:
        for key, owner, free in zip(found.tolist(), of.tolist(), spare.tolist()):
            keys[owner][key] = free
    links = 0
    for a, left in enumerate(sets):
        for b in range(a):
            if 100 * len(left & sets[b]) >= part * len(left | sets[b]):
                both = keys[a].keys() & keys[b].keys()
                assert len(both) > max(min(keys[a][k] for k in both), min(keys[b][k] for k in both))
                links += 1
    assert links > 5


def test_memory_of_sketching_does_not_grow_with_the_batch():
    # Made-up texts of random words, 24 MB in one batch.
    random = np.random.default_rng(1)
    words = random.integers(10**6, 10**7, (1000, 3000)).astype(str)
    batch = pa.RecordBatch.from_arrays([pa.array([" ".join(w) for w in words.tolist()])], names=["text"])
    tracemalloc.start()
    try:
        rows = sum(part.num_rows for part in ngram_join.sketch_texts(iter([batch]), 5, ngram_join.Threshold(80), 5))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows > 1000 * 600
    assert most < 3 * batch.nbytes


def test_memory_of_comparing_many_sets():
    # Made-up near copies, as many as two parts of a large group have.
    random = np.random.default_rng(2)
    base = random.integers(0, 1 << 63, 260).tolist()
    sets = [set(base[i % 40 :]) | set(random.integers(0, 1 << 63, i % 40).tolist()) for i in range(2 * ngram_join.TILE_SETS)]
    shingles, first = as_sets(sets)
    tracemalloc.start()
    try:
        links = list(ngram_join.linked_in(shingles, first, ngram_join.Threshold(80)))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert {b for _, b in links} >= {i for i in range(1, len(sets)) if i % 40 < 20}
    assert most < 60_000_000
