"""From raw documents to packed training sequences, one stage after the other.

Each stage takes what the one before it kept, and its result is written before
the next begins, so a run that breaks off loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualiscope.llm import decontamination, language, ngram_join, packing, quality
from qualiscope.llm.batches import keep_rows
from qualiscope.llm.jobs import read
from qualiscope.llm.storage import stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told; texts without letters go, and so do unclear mixtures."""
    model = language.fit_language_model(docs)
    known = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= 0.4)
    return keep_rows(docs, docs.columns.index("text"), lambda d, text: language.identify_language(d, model, text_col=text), known)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resemble those labelled as good more than those labelled as bad."""
    model = quality.fit_quality_model(docs, read(spark, sf_dir, "labels"))
    good = F.col("score") >= 0.5
    return keep_rows(docs, docs.columns.index("text"), lambda d, text: quality.score_quality(d, model, text_col=text), good)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    groups = ngram_join.near_duplicate_groups(docs, size=5, similarity=ngram_join.Threshold(80))
    return ngram_join.keep_one_per_group(docs, groups)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    return decontamination.remove_contaminated(docs, read(spark, sf_dir, "benchmark"), window=10)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every remaining document in sequences of 4096 tokens."""
    return packing.pack_documents(docs, capacity=4096)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
