"""Jobs over a folder of tables: each applies one operator of this package to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualiscope.llm import (
    bpe,
    decontamination,
    language,
    neighbours,
    ngram_join,
    packing,
    perspectives,
    quality,
    sharding,
    url_filter,
    warc,
)

from qualiscope.session import new_output_path


# Which parts of the web the page filter takes or leaves without looking further.
PAGE_RULES = [
    url_filter.Rule("net", "/", block=True),
    url_filter.Rule("example.net", "/en/", block=False),
    url_filter.Rule("example.com", "/de/", block=True),
    url_filter.Rule("org", "/fr/", block=False),
]


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def held_out(id_col: str = "doc_id"):
    """Marks a third of the rows, by a checksum of their id, that no model learns from."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(3)) == 1


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the documents that aren't held out."""
    docs = read(spark, root, "documents")
    model = language.fit_language_model(docs.filter(~held_out()))
    docs = docs.withColumn("held_out", held_out())
    return language.identify_language(docs, model, keep=("doc_id", "held_out"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose 4-word shingles agree to 85 percent or more."""
    docs = read(spark, root, "documents")
    return ngram_join.near_duplicate_groups(docs, size=4, similarity=ngram_join.Threshold(85))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality, learned from labels of the documents that aren't held out."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    model = quality.fit_quality_model(docs, labels.filter(~held_out()), metadata=("n_chars",))
    docs = docs.withColumn("held_out", held_out())
    scored = quality.score_quality(docs, model, metadata=("n_chars",), keep=("doc_id", "held_out"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document occurs verbatim in the benchmark, and in which items."""
    docs, items = read(spark, root, "documents"), read(spark, root, "benchmark")
    found = decontamination.find_benchmark_text(docs, items, window=10, keep=("doc_id",))
    names = F.array_sort(F.transform("matches", lambda m: m["item"]))
    return found.select(
        "doc_id",
        "n_words",
        F.expr("aggregate(spans, 0L, (sum, s) -> sum + s.words)").alias("n_hit"),
        F.size("matches").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    return packing.pack_documents(read(spark, root, "documents"), capacity=4096, end_token=1)


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page as WARC and list the records found on reading the archive back."""
    pages = read(spark, root, "pages")
    folder = new_output_path(spark, "page-archive")
    warc.write_archives(pages, folder)
    kind = pages.schema["page_id"].dataType
    return warc.read_archives(spark, folder, payload=False).select(
        F.col("key").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all embeddings."""
    return neighbours.nearest_neighbours(read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def dialogue_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation as a chat training text, once from each participant's side."""
    return perspectives.rotate_perspectives(read(spark, root, "conversations"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document among 40, and its shard if there were one more."""
    tree = sharding.even_tree(40)
    placed = sharding.assign_shards(read(spark, root, "documents"), tree, sharding.add_shard(tree))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to take, by their URLs."""
    judged = url_filter.judge_urls(read(spark, root, "pages").select("page_id", "url"), PAGE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "template")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How every document is spelled in tokens, and what these say when they are read back."""
    coded = bpe.encode_texts(read(spark, root, "documents"), keep=("doc_id",))
    return bpe.decode_tokens(coded).select(
        "doc_id",
        F.expr("octet_length(tokens) div 4").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
