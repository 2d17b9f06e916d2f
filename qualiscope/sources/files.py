"""Readers for the hand-kept lookup files and the scorecard records file.

* District files: one headerless CSV per submarket, named ``<submarket>.csv``;
  each line is ``site_id,district``.  Line numbers matter (the last line for a
  site wins), so each small file is read whole and its lines numbered with
  ``posexplode`` instead of relying on row order, which Spark does not keep.
* Cluster mapping: one CSV with a header, columns submarket and cluster.
* Scorecard records: JSON files, each one array of records.
* Contribution records: JSON Lines whose fields are all text.

A missing file or folder reads as an empty table with the declared schema.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualiscope.functions.numeric import clean_nonnegative, clean_signed
from qualiscope.sources.tables import SCHEMAS

SCORECARD_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("periodend", T.StringType()),
        T.StructField("edmarket", T.StringType()),
        T.StructField("metricname", T.StringType()),
        T.StructField("metricnum", T.DoubleType()),
        T.StructField("metricden", T.DoubleType()),
        T.StructField("metric_value", T.DoubleType()),
        T.StructField("impact", T.DoubleType()),
    ]
)

# The contribution feed as records of text fields.
CONTRIBUTION_RECORD_SCHEMA = T.StructType([T.StructField(f.name, T.StringType()) for f in SCHEMAS["contribution"]])

# Text that is a number: decimal, with or without exponent, or one of the special values.
_NUMBER = r"(?i)^[+-]?([0-9]+\.?[0-9]*(e[+-]?[0-9]+)?|\.[0-9]+(e[+-]?[0-9]+)?|inf|infinity|nan)$"

# A line of a CSV file with its end: fields quoted from their first character
# may hold line breaks, all others end with the line.
_FIELD = r'(?:"(?:[^"]++|"")*+"[^,\r\n]*+|[^,\r\n]*+)'
_CSV_LINE = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r\n|\r|\n|\z)"

_MISSING = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _missing(err: AnalysisException) -> bool:
    return any(tag in str(err) for tag in _MISSING)


def read_district_files(spark: SparkSession, folder: str) -> DataFrame:
    """All ``<submarket>.csv`` district files of a folder as (submarket, line, site_id, district).

    A line with one field has a null district; a line ``site,`` has ''.
    Fields follow CSV rules: a field quoted from its first character may hold
    commas, doubled quotes and line breaks, while a quote after leading blanks
    is plain text.  Values are kept as written (trimming is the lookup's job).
    Lines end in LF, CRLF or CR; a field with line breaks counts as part of one
    line.  Empty lines keep their number but produce no row.
    """
    try:
        # ``wholetext`` must go through text()'s own argument: its default
        # would override an option set earlier on the reader.
        raw = spark.read.text(os.path.join(folder, "*.csv"), wholetext=True)
    except AnalysisException as err:
        if _missing(err):
            return spark.createDataFrame([], SCHEMAS["district_map"])
        raise
    # File names come back URL-encoded; keep a literal '+' from turning into a space.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    files = raw.select(F.regexp_replace(name, r"\.csv$", "").alias("submarket"), "value")
    lines = files.select(
        "submarket", F.posexplode(F.regexp_extract_all("value", F.lit(_CSV_LINE), 1)).alias("pos", "text")
    ).filter(F.col("text") != "")
    parsed = lines.select(
        "submarket",
        (F.col("pos") + 1).cast("int").alias("line"),
        F.from_csv("text", "site_id STRING, district STRING", {"escape": '"', "multiLine": "true"}).alias("f"),
        F.col("text").contains(",").alias("has_comma"),
    )
    return parsed.select(
        "submarket",
        "line",
        F.coalesce(F.col("f.site_id"), F.lit("")).alias("site_id"),
        F.when(F.col("has_comma"), F.coalesce(F.col("f.district"), F.lit(""))).alias("district"),
    )


def read_cluster_map(spark: SparkSession, path: str) -> DataFrame:
    """The cluster mapping CSV as raw (submarket, cluster) lines, found by the header's names."""
    try:
        table = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    except AnalysisException as err:
        if _missing(err):
            return spark.createDataFrame([], SCHEMAS["cluster_map"])
        raise
    named = {name.strip().lower(): name for name in table.columns}
    return table.select(
        *[(F.col(f"`{named[c]}`") if c in named else F.lit(None).cast("string")).alias(c) for c in ("submarket", "cluster")]
    )


def read_scorecard_records(spark: SparkSession, path: str) -> DataFrame:
    """Scorecard JSON array file(s) as the typed scorecard table.

    Each file holds one JSON array; files are parsed in parallel.  A record
    missing a field gets null there.
    """
    try:
        raw = spark.read.schema(SCORECARD_RECORD_SCHEMA).option("multiLine", True).json(path)
    except AnalysisException as err:
        if _missing(err):
            return spark.createDataFrame([], SCHEMAS["scorecard"])
        raise
    return raw.select(
        F.to_date(F.substring("periodend", 1, 10)).alias("day"),
        F.col("edmarket").alias("market"),
        F.col("metricname").alias("metric"),
        F.col("metricnum").alias("num"),
        F.col("metricden").alias("den"),
        F.col("metric_value").alias("value"),
        F.col("impact"),
    )


def read_contribution_records(spark: SparkSession, path: str) -> DataFrame:
    """Contribution records whose measures arrive as text, typed and cleaned.

    One row per record, repeats included, with the feed's labels as written.
    ``failures``, ``contribution``, ``actual`` and ``target`` are the measures'
    numbers, blanks around them aside.  Absent or unreadable ones, NaN and
    infinities become 0, and so do negatives except in ``contribution``.
    ``unreadable`` counts the measures that are there but aren't numbers.
    Periods that aren't timestamps are null.
    """
    try:
        raw = spark.read.schema(CONTRIBUTION_RECORD_SCHEMA).json(path)
    except AnalysisException as err:
        if not _missing(err):
            raise
        raw = spark.createDataFrame([], CONTRIBUTION_RECORD_SCHEMA)
    measures = ["extra_failures", "idx_contr", "actual", "target"]
    trimmed = raw.withColumns({c: F.regexp_replace(c, r"^\s+|\s+$", "") for c in measures})
    readable = {c: F.col(c).rlike(_NUMBER) for c in measures}
    unreadable = [F.coalesce((~readable[c]).cast("int"), F.lit(0)) for c in measures]
    # A step of its own: the cleaning below tests each number several times, which would parse its text each time.
    numbers = trimmed.withColumns(
        {c: F.when(readable[c], F.col(c).try_cast("double")) for c in measures}
        | {"unreadable": sum(unreadable[1:], unreadable[0])}
    )
    return numbers.select(
        "site_id", "metric", "focus_level",
        *[F.col(c).try_cast("timestamp_ntz").alias(c) for c in ("period_start", "period_end")],
        clean_nonnegative("extra_failures").alias("failures"),
        clean_signed("idx_contr").alias("contribution"),
        clean_nonnegative("actual").alias("actual"),
        clean_nonnegative("target").alias("target"),
        "submarket", "cluster", "vendor", "unreadable",
    )
