"""Byte-pair encoding by an automaton, against merging pair by pair and the tokenizer library."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from qualiscope.llm import bpe, jobs, packing


def merged(word, ranks):
    """Brute force: join the leftmost pair of the earliest merge until none is left."""
    parts = list(word)
    while True:
        known = [(ranks[pair], i) for i, pair in enumerate(zip(parts, parts[1:])) if pair in ranks]
        if not known:
            return parts
        at = min(known)[1]
        parts[at : at + 2] = [parts[at] + parts[at + 1]]


@pytest.mark.parametrize("seed", range(6))
def test_paths_are_what_merging_gives(seed):
    random.seed(seed)
    tokens, merges = list("abc"), []
    while len(merges) < 60:
        # Learned like real ones: each merge joins two tokens that stand side by side in some text.
        parts = merged("".join(random.choices("abc", k=30)), {pair: i for i, pair in enumerate(merges)})
        at = random.randrange(len(parts) - 1)
        merges.append((parts[at], parts[at + 1]))
        tokens += [parts[at] + parts[at + 1]] * (parts[at] + parts[at + 1] not in tokens)
    automaton = bpe.Automaton({t: i for i, t in enumerate(tokens)}, merges)
    ranks = {pair: i for i, pair in enumerate(merges)}
    words = ["".join(random.choices("abc", k=random.randrange(30))) for _ in range(300)] + ["a" * n for n in range(20)]
    letters = np.array(["abc".index(c) for w in words for c in w], dtype=np.int64)
    ids, sizes = automaton.encode(letters, np.array([len(w) for w in words]))
    found = [[tokens[i] for i in part] for part in np.split(ids, np.cumsum(sizes)[:-1])]
    assert found == [merged(w, ranks) for w in words]


def test_merges_out_of_order_are_refused():
    with pytest.raises(ValueError, match="'ab' and 'c'"):
        bpe.Automaton({t: i for i, t in enumerate(["a", "b", "c", "ab", "abc"])}, [("ab", "c"), ("a", "b")])


# Made up for the test: odd spellings, marks and scripts.
ODD = [
    None, "", " \n ", "Hello World hello", "it's I'LL \"'s", "a<|endoftext|>b <|startoftext|>", "İstanbul ß é",
    "no break wide\u0085next", "日本語" * 70, "ab" * 3000, "x" * 700, "12ab-34", "\x00\x01\x1c", "😀👩‍👧", "Hello World hello",
]


def test_same_as_the_tokenizer_library(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = packing.load_tokenizer(path)
    coded = bpe.encode_texts(texts(ODD), tokenizer=path)
    assert coded.columns == ["doc_id", "text", "row", "shard", "tokens"]
    rows = {r["doc_id"]: r for r in bpe.decode_tokens(coded).collect()}
    assert len(rows) == len(ODD)
    for number, text in enumerate(ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[number]["tokens"], dtype="<u4").tolist() == ids, text
        assert rows[number]["decoded"] == library.decode(ids, skip_special_tokens=False), text
        assert rows[number]["text"] == text and rows[number]["row"] == "kept"


def test_no_documents(texts, spark):
    none = texts(["a"]).filter("doc_id < 0")
    assert bpe.decode_tokens(bpe.encode_texts(none)).collect() == []


def test_digests_of_a_whole_table(spark, tmp_path):
    docs = [(1, "Some words, some more"), (2, None), (3, "Some words, some more")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    library = packing.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = {r["doc_id"]: r for r in jobs.document_tokens(spark, str(tmp_path)).collect()}
    for number, text in docs:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[number]["n_tokens"] == len(ids)
        assert rows[number]["ids_sha256"] == hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest()
        assert rows[number]["decoded_sha256"] == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_known_words_are_forgotten_in_time(monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_TOKENS", 5)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = bpe.automaton_words(path)
    for text in ("one two three four five six", "seven eight nine ten one", "one two"):
        ids, first = packing.tokenize(pa.array([text]), known, None)
        assert bpe.read_labels(ids, first, bpe.arc_labels(path)).to_pylist()[0].replace("</w>", "") == text
