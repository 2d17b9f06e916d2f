"""Several result tables delivered as one long DataFrame.

A page job produces several differently shaped parts.  Instead of nesting
them into one row (which would pull every part into a single task), each
row of each part becomes one (section, row) record with the row as JSON
text, so the union stays distributed and every part keeps its own schema.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def report_sections(parts: dict[str, DataFrame]) -> DataFrame:
    """Union the parts as (section, row-as-JSON) records."""
    frames = [
        df.select(
            F.lit(name).alias("section"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias("row"),
        )
        for name, df in parts.items()
    ]
    return reduce(DataFrame.unionByName, frames)


def section(report: DataFrame, name: str, schema: str | StructType) -> DataFrame:
    """Read one part back out of a report with its schema (a DDL string or a StructType)."""
    return report.filter(F.col("section") == name).select(F.from_json("row", schema).alias("r")).select("r.*")
