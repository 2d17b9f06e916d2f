"""Intermediate tables that several steps read, written to the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from qualiscope.session import new_output_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, which also cuts its lineage.

    The files lie in the folder that ``spark.checkpoint.dir`` names, so a lost
    executor costs nothing that was written before.
    """
    path = new_output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
