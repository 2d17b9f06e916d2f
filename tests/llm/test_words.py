import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from qualiscope.llm.batches import portions, runs
from qualiscope.llm.words import ALPHANUMERIC, BLANK_SEPARATED, hash_words

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="aB é\n\x00-7ß", max_size=30)), max_size=8)


@settings(max_examples=60, deadline=None)
@given(TEXTS)
def test_words_are_those_that_split_finds(values):
    hashes, first = hash_words(pa.array(values, pa.string()), BLANK_SEPARATED)
    found = {}
    for value, a, b in zip(values, first, first[1:]):
        words = (value or "").encode().lower().split()
        assert len(words) == b - a
        for word, number in zip(words, hashes[a:b].tolist()):
            assert found.setdefault(word, number) == number
    assert len(set(found.values())) == len(found)


def test_words_longer_than_a_piece():
    long = "x" * 200_000
    hashes, first = hash_words(pa.array([f"a {long} b", f"{long}-{long}"]), ALPHANUMERIC)
    assert first.tolist() == [0, 3, 5]
    assert hashes[1] == hashes[3] == hashes[4] and len(set(hashes.tolist())) == 3


def test_runs_join_over_batches_and_portions_keep_all_rows():
    batches = [pa.record_batch({"k": [1, 1]}), pa.record_batch({"k": [1, 2]}), pa.record_batch({"k": [2, 3]})]
    assert [t["k"].to_pylist() for t in runs(iter(batches), "k")] == [[1, 1, 1], [2, 2], [3]]
    batch = pa.record_batch({"t": pa.array(["a" * 50, None, "b" * 5, "", "c" * 5])})
    cut = list(portions(iter([batch]), text=0, size=10))
    assert sum((p.column(0).to_pylist() for p in cut), []) == batch.column(0).to_pylist()
    assert len(cut) == 2 and np.all([p.num_rows for p in cut])
