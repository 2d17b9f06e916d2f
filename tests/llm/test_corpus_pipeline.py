"""Every stage of the corpus pipeline on small made-up tables with odd rows, no rows and clashing columns."""

import random

import pytest

import corpus_pipeline

# Made-up texts: words of two languages, and advertising as an example of a bad text.
ENGLISH = "the of and to that was with for this from have they which would there their when about water people".split()
FRENCH = "le de et que pour dans une avec sur plus pas sont cette mais tout leur nous comme maison toujours".split()
ADVERT = "buy cheap pills now click here free winner bonus casino".split()
ITEM = "seven brown foxes carried twelve wooden boxes over nine frozen rivers"

# Names that the stages use themselves.
CLASHING = ["extra", "score", "lang_pred", "component_id", "spans", "matches", "row", "set_id", "length"]
LONG = 40_000  # words


def text(words, count, seed):
    picked = random.Random(seed)
    return " ".join(picked.choice(words) for _ in range(count))


def rows():
    """Documents by id; from 900 on the odd ones."""
    found = {i: (text(ENGLISH if i % 2 else FRENCH, 60, i), "en" if i % 2 else "fr") for i in range(80)}
    found |= {i: (text(ADVERT, 60, i), "en") for i in range(100, 140)}
    found |= {900: (None, None), 901: ("", "en"), 902: ("12 34 !", "en"), 903: (found[1][0], "en"), 904: (found[1][0] + " water", None)}
    found |= {905: (f"{text(ENGLISH, 30, 905)} {ITEM.upper()} {text(ENGLISH, 30, 906)}", "en"), 906: (text(ENGLISH, LONG, 907), "en")}
    return [(i, t, lang, *[7] * len(CLASHING)) for i, (t, lang) in found.items()] + [(3, *found[3], *[7] * len(CLASHING)), (None, text(ENGLISH, 60, 1000), "en", *[7] * len(CLASHING))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    columns = ", ".join(f"{c} int" for c in CLASHING)
    spark.createDataFrame(rows(), f"doc_id long, text string, lang string, {columns}").write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, 0) for i in range(0, 60)] + [(i, 0, 0) for i in range(100, 130)] + [(None, 1, None), (5, None, 0), (5, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [(1, ITEM), (1, ITEM), (2, None), (None, ""), (3, "no such words")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def ids(docs):
    return sorted((r.doc_id for r in docs.select("doc_id").collect()), key=lambda i: (i is None, i))


ALL = sorted(r[0] for r in rows() if r[0] is not None) + [None]


@pytest.mark.parametrize(
    "stage,gone",
    [
        ("language", {900, 901, 902}),
        ("near duplicates", {903, 904}),
        ("benchmark", {905}),
    ],
)
def test_a_stage_removes_what_it_should_and_nothing_else(spark, folder, stage, gone):
    docs = corpus_pipeline.read(spark, folder, "documents")
    kept = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    assert ids(kept) == [i for i in ALL if i not in gone]


def test_the_quality_stage_removes_bad_texts(spark, folder):
    docs = corpus_pipeline.read(spark, folder, "documents")
    kept = corpus_pipeline.good_quality(spark, docs, folder)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    # Texts without words are judged by their structure alone, so either way is right.
    assert [i for i in ids(kept) if i not in (900, 901, 902)] == [i for i in ALL if i is None or not (100 <= i < 140 or i in (900, 901, 902))]


def test_the_whole_pipeline_packs_what_is_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    left = [i for i in ALL if i is None or i < 100 or i == 906]
    pieces = packed.collect()
    assert [r.doc_id for r in sorted(pieces, key=lambda r: (r.doc_id is None, r.doc_id)) if r.piece == 0] == left
    ends = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) == 4096
    assert sum(r.length for r in pieces if r.doc_id == 906) > LONG


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_no_documents(spark, folder, stage):
    docs = corpus_pipeline.read(spark, folder, "documents").limit(0)
    assert dict(corpus_pipeline.STAGES)[stage](spark, docs, folder).count() == 0
