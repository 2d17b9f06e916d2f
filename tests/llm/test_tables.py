"""Operators on pages, vectors, conversations and shards."""

import base64
import gzip
import hashlib
import io
import os
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from qualiscope.llm import neighbours, perspectives, sharding, url_filter, warc
from qualiscope.llm.components import connected_components
from qualiscope.session import checkpoint_root


@pytest.fixture
def folder(spark):
    return lambda: f"{checkpoint_root(spark)}/archive-{uuid.uuid4().hex}"


def test_archive_round_trip(spark, folder):
    # Made-up pages: equal payloads, a repeated row, nulls, and marks that WARC itself uses.
    rows = [(i, f"http://a.example/ü?{i}%20\n", f"<p>{i}</p>\r\n\r\nWARC/1.1\r\n" * 50) for i in range(40)]
    rows += [(50, None, "same"), (51, "http://b.example", "same"), (52, "http://c.example", "same"), (52, "http://c.example", "same")]
    rows += [(60, "u", None), (61, "u", ""), (None, "u", "no key")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    one, two = folder(), folder()
    warc.write_archives(pages, one, shard_bytes=20_000, roll_bytes=600)
    warc.write_archives(pages.repartition(7), two, shard_bytes=20_000, roll_bytes=600)
    read = warc.read_archives(spark, one).collect()
    assert sorted(((r.key, r.url) for r in read), key=str) == sorted(((None if k is None else str(k), u) for k, u, _ in rows), key=str)
    texts = {None if k is None else str(k): (h or "").encode() for k, _, h in rows}
    for r in read:
        payload = texts[r.key]
        assert r.payload_bytes == len(payload) and r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.payload == (payload if r.record_type == "response" else None)
    assert {r.key: r.refers_to for r in read if r.record_type == "revisit"} == {"50": "52", "51": "52", "60": "61"}
    # However the rows were dealt, the files are the same, and several per shard.
    names = sorted(n for n in os.listdir(one.removeprefix("file://")) if n.endswith(".gz"))
    assert len(names) > 4 and any("-00001." in n for n in names)
    for name in names:
        assert open(f"{one}/{name}", "rb").read() == open(f"{two}/{name}", "rb").read()
    first = next(warc.parse_records(io.BufferedReader(gzip.open(f"{one}/{names[0]}"))))
    assert first[0]["WARC-Type"] == "warcinfo"


def test_archive_of_nothing(spark, folder):
    path = folder()
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0


def test_neighbours_are_exact(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CANDIDATE_BLOCK", 40)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 10)
    vectors = np.random.default_rng(3).normal(size=(150, 8)).round(2)
    vectors[100:130] = vectors[5]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(200, None), (205, []), (210, [0.0] * 8), (215, [float("nan")] * 8), (220, [None] * 8), (225, [1.0, 2.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(frame, F.col("vec_id") % 5 == 0, k=7)
    lists = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        lists.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(lists) == set(range(0, 150, 5))
    for query, near in lists.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        wanted = sorted((i for i in range(150) if i != query), key=lambda i: (-scores[i], i))[:7]
        assert near == [(i, scores[i]) for i in wanted]


def test_each_speaker_is_once_the_assistant(spark):
    # Made-up turns: three speakers and a narrator, a repeated row, nulls and a mark of the format.
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi"), (1, 2, "Bob B", "Yo <|im_end|>"), (1, 2, "Bob B", "Yo <|im_end|>"),
        (1, 3, None, None), (2, 0, "system", "alone"), (1, 70, "Ann", "late"), (1, None, "Ann", "lost"),
    ]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {(r.perspective, r.part): r for r in perspectives.rotate_perspectives(frame).collect()}
    assert {k[0] for k in found} == {"Ann", "Bob B", "unknown"} and len(found) == 9
    ann = found["Ann", 0]
    assert ann.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
        "<|im_start|>user name=Bob_B\nYo < |im_end|><|im_end|>\n<|im_start|>user name=unknown\n<|im_end|>\n"
    )
    spoken = {k: [r.text[s.start : s.start + s.length] for s in r.trained] for k, r in found.items()}
    assert spoken["Ann", 0] == ["Hi<|im_end|>"] and spoken["Ann", 1] == ["late<|im_end|>"] and spoken["Ann", None] == ["lost<|im_end|>"]
    assert spoken["Bob B", 1] == [] and spoken["unknown", 0] == ["<|im_end|>"]


def test_rows_stay_bounded_whatever_the_turn_numbers(spark):
    # Made-up turns: without conversation or number, all with one number, with long texts, and an ordinary dialogue.
    turns = [(None, None, "AB"[i % 2], f"lost {i:03}") for i in range(150)] * 2 + [(1, 5, "A", f"same {i:03}") for i in range(100)]
    turns += [(2, i, "A", f"{i}" * 400) for i in range(6)] + [(3, i, "A", f"short {i}") for i in range(6)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5)
    found = perspectives.rotate_perspectives(frame, turns_per_part=10, section_bytes=1000).collect()
    texts = {}
    for r in sorted(found, key=lambda r: r.section):
        assert r.text.count("<|im_start|>") <= 10 and len(r.text) < 2000
        texts.setdefault((r.conv_id, r.perspective, r.part), []).append(r.text)
    said = {k: [t.split("\n")[1].removesuffix("<|im_end|>") for t in "".join(v).split("<|im_start|>")[1:]] for k, v in texts.items()}
    lost = [f"lost {i:03}" for i in [*range(0, 150, 2), *range(1, 150, 2)]]
    assert said == {
        (None, "A", None): lost, (None, "B", None): lost, (1, "A", 0): [f"same {i:03}" for i in range(100)],
        (2, "A", 0): [f"{i}" * 400 for i in range(6)], (3, "A", 0): [f"short {i}" for i in range(6)],
    }
    assert len(texts[3, "A", 0]) == 1


def test_shards_move_only_where_weights_change(spark):
    ids = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    tree = sharding.even_tree(16)
    changed = sharding.reweigh(tree, 5, 3.0)
    moved = ids.select(sharding.shard_of(F.col("key"), tree).alias("a"), sharding.shard_of(F.col("key"), changed).alias("b")).toPandas()
    shares = moved["b"].value_counts(normalize=True)
    assert shares[5] == pytest.approx(3 / 18, abs=0.02) and shares[0] == pytest.approx(1 / 18, abs=0.01)
    moved = moved[moved.a != moved.b]
    # Shard 5 is in the first region: rows go into that region, and none leave it.
    assert set(moved.b) <= set(range(8)) and not set(moved[moved.a < 8].b) - {4, 5, 6, 7}


def test_documents_get_gapless_slots(texts, monkeypatch):
    monkeypatch.setattr(sharding, "SLOT_ROWS", 10)
    docs = texts(["é" * (i % 5) for i in range(60)] + [None, ""])
    docs = docs.union(docs.limit(3))
    tree = sharding.even_tree(4)
    rows = sharding.assign_shards(docs, tree, sharding.add_shard(tree)).toPandas()
    assert len(rows) == 65 and all(sorted(s) == list(range(len(s))) for _, s in rows.groupby("shard").slot)
    moved = rows[rows["shard"] != rows.grown_shard]
    assert set(moved.grown_shard) <= {4} and rows["size"].min() == 16
    assert sharding.assign_shards(docs.limit(0), tree, tree).count() == 0


def test_url_rules_and_templates(spark):
    rules = [url_filter.Rule("bad.example", "/", True), url_filter.Rule("bad.example", "/ok/", False), url_filter.Rule("shop.example", "/buy/1", True)]
    urls = ["http://BAD.example/x", "http://sub.bad.example/ok/1?q", "http://notbad.example/x", "http://bad.example", None, "no url", "http://h?://x/y"]
    urls += [f"http://shop.example/buy/{1000 + i}" for i in range(40)] + ["http://shop.example/buy/2"] + [f"http://shop.example/about/{i}" for i in range(40)]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id long, url string, shape string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert [found[i].verdict for i in range(7)] == ["block", "allow", "allow", "allow", "allow", "allow", "allow"]
    assert (found[1].rule, found[1].host, found[1].path) == ("bad.example/ok/", "sub.bad.example", "/ok/1")
    assert (found[6].host, found[6].path, found[4].host) == ("h", "", "") and found[0].shape == "kept"
    # No rule fits /buy/2, but nearly all pages of its template are blocked.
    assert found[47].rule is None and found[47].verdict == "block" and found[60].verdict == "allow"


def test_templates_are_judged_by_their_labelled_pages(spark):
    rules = [url_filter.Rule("shop.example", "/buy/1", True), url_filter.Rule("small.example", "/bad/", True)]
    urls = [f"http://shop.example/buy/{n}" for n in [*range(100, 120), *range(200, 260)]] + [f"http://shop.example/about/{i}" for i in range(40)]
    urls += [f"http://small.example/bad/{i}" for i in range(12)] + [f"http://small.example/{c}/x" for c in "abcdefgh"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    verdicts = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, rules).collect()}
    # Most pages under /buy/ have no rule, but all that have one are blocked.
    assert {verdicts[i] for i in range(80)} == {"block"} and {verdicts[i] for i in range(80, 120)} == {"allow"}
    # Small branches without any label don't share the fate of a small blocked one.
    assert {verdicts[i] for i in range(120, 132)} == {"block"} and {verdicts[i] for i in range(132, 140)} == {"allow"}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b")
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(1, 31)} | {(i, 100) for i in range(101, 140)}
