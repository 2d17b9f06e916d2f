"""Writers: tables, the offender CSV export and JSON records.

Writers never overwrite or delete: each write goes to a folder that must not
exist yet (``errorifexists``), so a rerun never destroys earlier output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

# ISO 8601 local date-time with microseconds, so written timestamps read back exactly.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv_report(df: DataFrame, path: str) -> str:
    """One CSV file with a header line, quoting per CSV rules.

    Fields holding a comma, quote or line break are quoted with inner quotes
    doubled; nulls and empty text are written as nothing, zeros as 0.  The
    report is a ranked list bounded by its limit, so one writer task is
    enough.
    """
    (
        df.coalesce(1)
        .write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )
    return path


def write_json_records(df: DataFrame, path: str) -> str:
    """JSON Lines with ISO timestamps to the microsecond, null fields kept."""
    (
        df.write.mode("errorifexists")
        .option("ignoreNullFields", False)
        .option("timestampNTZFormat", ISO_MICROS)
        .option("timestampFormat", ISO_MICROS)
        .json(path)
    )
    return path


def write_parts(parts: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each table of a report as ``<folder>/<name>.parquet``; returns the paths by name."""
    return {name: write_table(part, os.path.join(folder, f"{name}.parquet")) for name, part in parts.items()}


def stored_copy(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once under the shared work folder and read it back.

    Used where several results derive from one intermediate: each result
    then scans the stored copy instead of recomputing the intermediate from
    the raw feed (differently pruned branches of one plan cannot share their
    shuffles).  It also cuts the lineage, so a lost executor never forces a
    rerun from the raw feed.  ``partition_by`` names low-cardinality columns
    to lay the copy out by, so readers filtering on them skip whole folders.
    """
    from qualiscope.session import new_output_path

    spark = df.sparkSession
    path = write_table(df, new_output_path(spark, name), partition_by)
    # The schema is known, so reading back needs no footer inference; the
    # select restores the column order that partitioning moves.
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
