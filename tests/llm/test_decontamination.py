"""Benchmark passages in documents, against a comparison word by word."""

import hashlib
import random
import re

import pytest

from qualiscope.llm import decontamination, jobs


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    """Number of words, covered places, and per item the length and place of its longest match."""
    words, hit, longest = words_of(text), set(), {}
    for name, item in items.items():
        item = words_of(item)
        size = min(window, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
        places = [i for i in range(len(words) - size + 1) if tuple(words[i : i + size]) in windows]
        hit.update(p for i in places for p in range(i, i + size))
        for i in places:
            for j in range(len(item)):
                length = 0
                while i + length < len(words) and j + length < len(item) and words[i + length] == item[j + length]:
                    length += 1
                if length >= size and length > longest.get(name, (0, 0))[0]:
                    longest[name] = length, i
    return len(words), hit, longest


@pytest.mark.parametrize("seed,window", [(1, 3), (2, 1), (3, 2), (4, 5)])
def test_equals_a_comparison_word_by_word(spark, texts, seed, window):
    random.seed(seed)
    some = lambda most: " ".join(random.choice(["a", "B", "c", "d,", "é"]) for _ in range(random.randrange(most)))
    items = {str(i): some(25) for i in range(8)} | {"90": "a a a a a a a", "91": "a b c z b c d", "92": ""}
    docs = [some(60) for _ in range(60)] + [None, "", "a b c d", "a " * 50, "x y z", "a b c d"]
    table = spark.createDataFrame([*items.items(), ("93", None)], "item_id string, text string")
    found = decontamination.find_benchmark_text(texts(docs), table, window=window).collect()
    assert len(found) == len(docs)
    for row in found:
        count, hit, longest = brute_force(docs[row["doc_id"]], items, window)
        assert row["n_words"] == count
        assert {p for s in row["spans"] for p in range(s["start"], s["start"] + s["words"])} == hit
        assert {m["item"]: (m["words"], m["start"]) for m in row["matches"]} == longest
        assert row["row"] == "kept" and row["shard"] == 7


def test_a_passage_put_together_from_two_places_is_no_match(spark, texts):
    items = spark.createDataFrame([("1", "a b c z b c d")], "item_id string, text string")
    match = decontamination.find_benchmark_text(texts(["a b c d"]), items, window=3).first()["matches"][0]
    assert (match["start"], match["words"]) == (0, 3)


def test_no_documents_and_very_long_ones(spark, texts):
    items = spark.createDataFrame([("1", " ".join(f"w{i}" for i in range(40)))], "item_id string, text string")
    assert decontamination.find_benchmark_text(texts(["a"]).filter("doc_id < 0"), items).collect() == []
    long = " ".join(f"w{i % 97}" for i in range(200_000))
    row = decontamination.find_benchmark_text(texts([long]), items).first()
    assert row["n_words"] == 200_000
    assert row["matches"][0]["words"] == 40 and row["matches"][0]["start"] == 0


def test_overlap_columns(spark, tmp_path):
    items = {"10": "one two three", "9": "four five", "11": "never there at all"}
    docs = [(1, "One two three four five six"), (2, None), (3, "five four"), (4, "one two three")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([*items.items()], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = {r["doc_id"]: r for r in jobs.benchmark_overlap(spark, str(tmp_path)).collect()}
    for number, text in docs:
        count, hit, longest = brute_force(text, items, 10)
        names = hashlib.sha256(",".join(sorted(longest)).encode()).hexdigest()
        found = rows[number]
        assert (found["n_words"], found["n_hit"], found["n_items"], found["items_sha256"], found["contaminated"]) == (count, len(hit), len(longest), names, bool(hit))
