"""Operators on documents, each with small made-up rows and the odd ones among them."""

import os
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from qualiscope.llm import decontamination, language, ngram_join, packing, quality

BASE = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()


def jaccard_groups(values, size, part):
    """Brute force: smallest linked id of every text."""
    sets = []
    for value in values:
        words = (value or "").lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(values)))
    for _ in values:
        for a, b in combinations(range(len(values)), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= part * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    return root, [len(s) for s in sets]


def near_copies(seed, count):
    random.seed(seed)
    values = []
    for _ in range(count):
        words = [random.choice(BASE) + str(random.randrange(3)) for _ in range(random.choice([3, 9, 40, 120]))]
        values.append(" ".join(words))
        for changes in random.sample(range(6), 3):
            copy = list(words)
            for _ in range(changes):
                copy[random.randrange(len(copy))] = random.choice(BASE)
            values.append(" ".join(copy))
    return values


@pytest.mark.parametrize("size,part", [(5, 80), (1, 50)])
def test_similarity_join_finds_every_link(texts, size, part):
    values = near_copies(size, 25) + [None, "", " \n", "Alpha", "alpha", "alpha"]
    found = ngram_join.near_duplicate_groups(texts(values), size=size, similarity=ngram_join.Threshold(part))
    roots, sizes = jaccard_groups(values, size, part)
    assert {tuple(r) for r in found.collect()} == {(i, sizes[i], roots[i]) for i in range(len(values))}


def test_large_families_are_compared_in_tiles(texts, monkeypatch):
    monkeypatch.setattr(ngram_join, "TILE_SETS", 5)
    for parts in (16, 1):
        monkeypatch.setattr(ngram_join, "WHOLE_PARTS", parts)
        values = near_copies(3, 8)
        found = ngram_join.near_duplicate_groups(texts(values))
        assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(jaccard_groups(values, 5, 80)[0]))


def test_texts_with_one_id_are_compared_by_their_own_words(spark):
    # Made-up texts: two under each id from 0 to 5, and a near copy of each under an id of its own.
    rows = []
    for i in range(12):
        words = [f"{w}{i}" for w in BASE * 2]
        words = [f"{w}{n // len(BASE)}" for n, w in enumerate(words)]
        rows += [(i // 2, " ".join(words)), (100 + i, " ".join([*words[:-1], "other"]))]
    found = ngram_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i // 2: i // 2 for i in range(12)} | {100 + i: i // 2 for i in range(12)}


def test_one_of_each_group_stays(texts):
    docs = texts([" ".join(BASE), "other words", " ".join(BASE), None])
    kept = ngram_join.keep_one_per_group(docs, ngram_join.near_duplicate_groups(docs))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3] and kept.columns == docs.columns
    assert ngram_join.near_duplicate_groups(docs.limit(0)).count() == 0


def test_benchmark_text_is_found_with_its_place(spark, texts):
    quote = " ".join(BASE[:12])
    docs = texts([f"One two. {quote.upper()}! three", quote[:40], None, "", "short item", f"x{quote}"])
    items = spark.createDataFrame([(5, quote), (10, "Short, item"), (11, None), (None, "three")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_benchmark_text(docs, items).collect()}
    assert [tuple(m) for m in found[0].matches] == [("5", 2, 12)]
    assert [tuple(s) for s in found[0].spans] == [(2, 13)] and found[0].n_words == 15
    assert [tuple(m) for m in found[4].matches] == [("10", 0, 2)]
    # One other first word leaves the windows from the second word on.
    assert [tuple(m) for m in found[5].matches] == [("5", 1, 11)]
    assert all(not found[i].spans for i in (1, 2, 3)) and found[0].row == "kept"
    clean = decontamination.remove_contaminated(docs, items)
    assert sorted(r.doc_id for r in clean.collect()) == [1, 2, 3] and clean.columns == docs.columns
    assert decontamination.remove_contaminated(docs, items.limit(0)).count() == docs.count()


def test_a_large_benchmark_is_searched_in_passes(spark, texts, monkeypatch):
    docs = texts([" ".join(BASE), " ".join(BASE[3:]), "none of it"])
    items = spark.createDataFrame([(i, " ".join(BASE[i : i + 11])) for i in range(6)], "item_id long, text string")
    whole = decontamination.find_benchmark_text(docs, items)
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES", 200)
    parts = decontamination.find_benchmark_text(docs, items)
    for a, b in zip(*(sorted(x.collect()) for x in (whole, parts))):
        assert (a.doc_id, a.spans, sorted(a.matches)) == (b.doc_id, b.spans, sorted(b.matches))


def test_language_of_held_out_texts(spark, texts):
    # Made-up mini languages that share letters but not words.
    random.seed(1)
    words = {"aa": ["kala", "kolu", "kami"], "bb": ["brest", "brunt", "frist"]}
    rows = [(" ".join(random.choices(words[lang], k=12)), lang) for lang in words for _ in range(20)]
    model = language.fit_language_model(spark.createDataFrame([*rows, (None, "aa"), ("kala", None)], "text string, lang string"))
    docs = texts(["Kala kolu", "brest brunt frist", "kalu komi", "brust frest", None, "", "12 !?"])
    found = {r.doc_id: r for r in language.identify_language(docs, model).collect()}
    assert [found[i].lang_pred for i in range(7)] == ["aa", "bb", "aa", "bb", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values()) and found[0].shard == 7
    empty = language.fit_language_model(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in language.identify_language(docs, empty).collect()} == {"und"}


def test_language_is_learned_from_whole_words(spark, monkeypatch):
    # Made-up words as long as texts, as in scripts without spaces: only their ends differ.
    rows = [("語" * 50 + "かなです" * 5, "aa"), ("語" * 50 + "漢字文也" * 5, "bb"), ("abc", "aa")]
    frame = spark.createDataFrame(rows, "text string, lang string")
    model = language.fit_language_model(frame)
    wanted = {f" {t} "[i : i + n] for t, _ in rows for n in range(1, 6) for i in range(len(t) + 3 - n)}
    assert set(model.grams) == wanted
    monkeypatch.setattr(language, "STRETCH", 7)
    cut = language.fit_language_model(frame)
    assert set(cut.grams) == wanted and all(np.allclose(cut.grams[g], model.grams[g]) for g in wanted)


def test_quality_of_held_out_texts(spark, texts):
    random.seed(2)
    good = [" ".join(random.choices(BASE, k=30)) + "." for _ in range(60)]
    bad = [" ".join("%%%" + w.upper() for w in random.choices(BASE, k=30)) for _ in range(60)]
    docs = texts([*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120) if i % 3] + [(0, None), (999, 1)], "doc_id long, quality int")
    model = quality.fit_quality_model(docs, labels, metadata=("row",))
    found = {r.doc_id: r.score for r in quality.score_quality(docs, model, metadata=("row",)).collect()}
    assert len(found) == 122 and all(0 <= s <= 1 for s in found.values())
    assert all((found[i] >= 0.5) == (i < 60) for i in range(0, 120, 3))
    flat = quality.fit_quality_model(docs, labels.limit(0))
    assert len({round(r.score, 9) for r in quality.score_quality(docs, flat).collect()}) == 1


def test_pairs_cost_linear_time_but_count_all():
    random = np.random.default_rng(0)
    model = quality.FactorisationMachine(0.1, random.normal(size=quality.WORD_SLOTS + 24), random.normal(size=(quality.WORD_SLOTS + 24, 3)))
    words, slots = np.array([5, 9, 5]), np.array([[quality.WORD_SLOTS + 2]])
    margin = model.parts(words, np.array([0, 3]), slots)[0][0]
    index, x = np.append(words, slots[0]), np.array([3**-0.5] * 3 + [1])
    pairs = sum(model.factors[index[i]] @ model.factors[index[j]] * x[i] * x[j] for i, j in combinations(range(4), 2))
    assert margin == pytest.approx(0.1 + model.weights[index] @ x + pairs, rel=1e-5)


def test_packing_keeps_every_token(texts):
    values = [None, "", "Hello, wörld!", "a b " * 700, "x" * 900, "<|endoftext|> it's 12", "nul\x00 nul x.'s ab12%'ll|c é.E", "Nul NUL\u0301"] + ["some words here"] * 30
    packed = packing.pack_documents(texts(values), capacity=512).toPandas().sort_values(["doc_id", "piece"])
    tokenizer = packing.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for doc, rows in packed.groupby("doc_id"):
        ids = np.array([*tokenizer.encode(values[doc] or "", add_special_tokens=False).ids, 1], dtype="<u4")
        assert rows["length"].tolist() == [min(512, len(ids) - a) for a in range(0, len(ids), 512)]
        assert rows["ids_crc32"].tolist() == [zlib.crc32(ids[a : a + 512].tobytes()) for a in rows["start"]]
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]] and rows["length"].sum() <= 512
    assert len(packed["sequence_id"].unique()) == -(-packed["length"].sum() // 512)
    assert packing.pack_documents(texts([]), capacity=512).count() == 0


def test_local_search_empties_a_bin():
    bins = packing.Bins(10)
    for number, lengths in enumerate([(6, 3), (4, 3, 2), (1, 1)]):
        bins.items.append([])
        bins.free.append(0)
        bins._place(number, 10)
        bins.change(number, add=lengths)
    packing.improve(bins)
    assert sorted(map(sum, bins.items)) == [0, 10, 10]


def test_packing_ends_when_no_exchange_is_left():
    # Between a third and a half of a bin: best fit alone leaves many bins with room.
    lengths = np.random.default_rng(4).integers(28, 48, 3000)
    bins, offsets = packing.pack(lengths, 100)
    items = {}
    for number, length, offset in sorted(zip(bins.tolist(), lengths.tolist(), offsets.tolist()), key=lambda x: (x[0], x[2])):
        assert offset == sum(items.setdefault(number, []))
        items[number].append(length)
    kinds = Counter(tuple(sorted(x)) for x in items.values())
    assert max(map(sum, kinds)) <= 100
    for target in kinds:
        free = 100 - sum(target)
        back = {0, *target, *map(sum, combinations(target, 2))}
        for source in kinds:
            if sum(source) <= sum(target) and (source != target or kinds[source] > 1):
                assert not any(0 < length - b <= free for length in source for b in back)
