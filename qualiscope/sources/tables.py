"""Explicit schemas and readers for the feed tables.

Every table is read with its declared schema instead of an inferred one, so
that site ids stay text (leading zeros matter) and timestamps stay zone-less.
Readers only declare the scan; column pruning and predicate pushdown into
Parquet come from the operators that use them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _I, _L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()
_TS, _DATE = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COUNTER_PAIRS = ["dl_bearer", "ul_bearer", "dl_cell", "ul_cell", "dl_single_tti", "dl_total", "dl_nsa", "dl_sa"]
DUAL_PAIRS = ["dl_dual", "dl_dual_covered"]

SCHEMAS: dict[str, T.StructType] = {
    "contribution": _schema(
        ("site_id", _S), ("metric", _S), ("focus_level", _S), ("period_start", _TS), ("period_end", _TS),
        ("extra_failures", _D), ("idx_contr", _D), ("actual", _D), ("target", _D),
        ("submarket", _S), ("cluster", _S), ("vendor", _S),
    ),
    "targets": _schema(
        ("week", _DATE), ("reporting_level", _I), ("reporting_key", _S), ("metric", _S), ("index_metric", _S),
        ("scorecard", _S), ("raw_green", _D), ("raw_yellow", _D), ("raw_yoy", _D),
        ("index_green", _D), ("index_yellow", _D), ("index_yoy", _D),
    ),
    "metric_facts": _schema(
        ("metric_key", _L), ("period_start", _DATE), ("period_end", _DATE), ("reporting_level", _I),
        ("reporting_key", _S), ("num", _D), ("den", _D),
    ),
    "metric_dim": _schema(("metric_key", _L), ("metric", _S)),
    "index_status": _schema(
        ("period_start", _DATE), ("period_end", _DATE), ("reporting_level", _I), ("reporting_key", _S),
        ("metric", _S), ("actual", _D), ("green", _D), ("yellow", _D), ("color", _S),
    ),
    "scorecard": _schema(
        ("day", _DATE), ("market", _S), ("metric", _S), ("num", _D), ("den", _D), ("value", _D), ("impact", _D),
    ),
    "cell_counters": _schema(
        ("ts", _TS), ("node", _S), ("cell", _S), ("dl_kbytes", _D), ("ul_kbytes", _D),
        *[(f"{p}_{s}", _D) for p in COUNTER_PAIRS for s in ("kbits", "secs")],
    ),
    "cell_dual_counters": _schema(
        ("ts", _TS), ("node", _S), ("cell", _S),
        *[(f"{p}_{s}", _D) for p in DUAL_PAIRS for s in ("kbits", "secs")],
    ),
    "district_map": _schema(("submarket", _S), ("line", _I), ("site_id", _S), ("district", _S)),
    "cluster_map": _schema(("submarket", _S), ("cluster", _S)),
}


def table_path(root: str, name: str) -> str:
    """Location of a table under a data folder: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one feed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the feed tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
