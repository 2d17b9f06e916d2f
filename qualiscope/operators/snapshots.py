"""Backfill of the national three-day offender ranking, one snapshot per day.

Every day D of the history gets the ranking that would have been shown with
``as_of = D``: rows whose period starts on or after D - 2 and ends by
D 23:59:59.  A daily row belongs to at most three such windows, so rows are
folded into partial sums per site, start and end day, those partials are
fanned out to the days they count for, and all snapshots are ranked in one
grouped pass (a per-day window limit), instead of one job per day.

Snapshots are appended to a table partitioned by ``as_of`` and ``run``.  A
rerun of a day writes a newer run next to the old one and readers keep the
newest run of each day, so replacing a day never deletes files.  A resumed
backfill starts at the first day not yet recorded as done.
"""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualiscope.catalog import LEVEL_NATIONAL, SEVERITY_CUTS, SITE_CATALOG
from qualiscope.functions.periods import at_level, day_last_second, day_start
from qualiscope.operators.offenders import clean_offender_measures, offenders_by_group, with_severity

SNAPSHOT_COLUMNS = [
    "as_of", "rank", "site_id", "avg_failures", "total_failures", "avg_contribution", "total_contribution",
    "record_count", "share_pct", "severity",
]


def history_days(contribution: DataFrame) -> DataFrame:
    """One row: the first and last calendar day of period_start."""
    return contribution.agg(
        F.min(F.to_date("period_start")).alias("_first"), F.max(F.to_date("period_start")).alias("_last")
    )


def snapshot_days(contribution: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Additive partial totals of the national catalog rows, repeated once per snapshot day they belong to.

    Rows with the same site, start day and effective end day count for
    exactly the same snapshot days, so they are first folded into one row
    of sums and counts (a map-side-combined hash aggregate, one row per
    site and day for daily data instead of one per metric); only those
    partials are fanned out to their days.
    """
    rows = contribution.filter(
        at_level("focus_level", LEVEL_NATIONAL) & F.col("metric").isin(list(SITE_CATALOG))
        & F.col("period_start").isNotNull() & F.col("period_end").isNotNull()
    )
    end_day = F.to_date("period_end")
    # period_end <= D 23:59:59 holds from the end's own day unless the end lies
    # in the last fraction of a second of its day.
    in_last_second = F.date_format("period_end", "HH:mm:ss.SSSSSS") > F.lit("23:59:59.000000")
    partials = rows.groupBy(
        "site_id",
        F.to_date("period_start").alias("_start"),
        F.when(in_last_second, F.date_add(end_day, 1)).otherwise(end_day).alias("_end"),
    ).agg(
        F.sum("extra_failures").alias("_f_sum"),
        F.count("extra_failures").alias("_f_n"),
        F.sum("idx_contr").alias("_c_sum"),
        F.count("idx_contr").alias("_c_n"),
        F.count(F.lit(1)).alias("_rows"),
    )
    first = F.greatest(F.col("_end"), F.col("_first"))
    last = F.least(F.date_add(F.col("_start"), 2), F.col("_last"))
    # The bounds are one row, so broadcasting them is always safe.
    bounded = partials.crossJoin(F.broadcast(days if days is not None else history_days(contribution)))
    fanned = bounded.withColumn(
        "as_of", F.explode(F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<date>")))
    )
    return fanned.drop("_first", "_last", "_start", "_end")


def offender_snapshots(
    contribution: DataFrame, limit: int = 1000, cuts=SEVERITY_CUTS, days: DataFrame | None = None
) -> DataFrame:
    """The three-day national ranking with severity for every day of the history."""
    fanned = snapshot_days(contribution, days)
    totals = fanned.groupBy("as_of", "site_id").agg(
        F.sum("_f_sum").alias("total_failures"),
        F.sum("_f_n").alias("_f_n"),
        F.sum("_c_sum").alias("total_contribution"),
        F.sum("_c_n").alias("_c_n"),
        F.sum("_rows").cast("long").alias("record_count"),
    ).select(
        "as_of", "site_id", "total_failures", "total_contribution", "record_count",
        F.when(F.col("_f_n") > 0, F.col("total_failures") / F.col("_f_n")).alias("avg_failures"),
        F.when(F.col("_c_n") > 0, F.col("total_contribution") / F.col("_c_n")).alias("avg_contribution"),
    )
    ranked = clean_offender_measures(offenders_by_group(totals, ["as_of"], "contribution", limit))
    return with_severity(ranked, "contribution", cuts, partition_by=["as_of"]).select(*SNAPSHOT_COLUMNS)


# Days finished by earlier runs, one row per (as_of, run).  A day whose
# snapshot is empty leaves no data partition behind, so completion is
# recorded here rather than inferred from the data.  The leading underscore
# keeps the folder out of the snapshot table's own scans.
DONE_FOLDER = "_done_days"


def _existing_days(spark: SparkSession, path: str) -> set[dt.date]:
    try:
        done = spark.read.parquet(os.path.join(path, DONE_FOLDER)).select("as_of").distinct().collect()
    except AnalysisException as err:  # a table that does not exist yet has no days
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return set()
        raise
    return {r.as_of for r in done}


def backfill_snapshots(
    contribution: DataFrame,
    path: str,
    chunk_days: int = 31,
    rerun: list[dt.date] | None = None,
    limit: int = 1000,
) -> list[dt.date]:
    """Append the snapshots of every missing day (and of ``rerun`` days) to ``path``.

    Days are written in order, ``chunk_days`` per job, and each chunk is
    recorded as done only after its snapshots are committed, so a stopped
    backfill resumes at its first unfinished day and a chunk cut short is
    simply written again under a newer run.  Returns the days written.
    """
    spark = contribution.sparkSession
    bounds = history_days(contribution).first()
    if bounds is None or bounds._first is None:
        return []
    all_days = [bounds._first + dt.timedelta(days=i) for i in range((bounds._last - bounds._first).days + 1)]
    done = _existing_days(spark, path)
    todo = sorted({d for d in all_days if d not in done} | set(rerun or []))
    written = []
    for i in range(0, len(todo), chunk_days):
        chunk = todo[i : i + chunk_days]
        days = spark.createDataFrame([(bounds._first, bounds._last)], "_first date, _last date")
        # A row counts for day D only if it starts on or after D - 2 and ends by
        # D 23:59:59, so these two bounds (pushed into the scan) keep exactly
        # the rows any day of the chunk can use.
        scoped = contribution.filter(
            (F.col("period_start") >= day_start(chunk[0] - dt.timedelta(days=2)))
            & (F.col("period_end") <= day_last_second(chunk[-1]))
        )
        snaps = offender_snapshots(scoped, limit=limit, days=days).filter(F.col("as_of").isin(chunk))
        run = time.strftime("%Y%m%d%H%M%S", time.gmtime()) + f"{time.time_ns() % 1_000_000_000:09d}"
        snaps.withColumn("run", F.lit(run)).write.mode("append").partitionBy("as_of", "run").parquet(path)
        marks = spark.createDataFrame([(d, run) for d in chunk], "as_of date, run string")
        marks.coalesce(1).write.mode("append").parquet(os.path.join(path, DONE_FOLDER))
        written += chunk
    return written


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Every day's snapshot as its newest finished run left it.

    The record of finished runs decides, not the data: a rerun that found no
    rows leaves its day empty, and a run that broke off is never read.
    """
    newest = spark.read.parquet(os.path.join(path, DONE_FOLDER)).groupBy("as_of").agg(F.max("run").alias("run"))
    table = spark.read.parquet(path).withColumn("run", F.col("run").cast("string"))
    return table.join(newest, ["as_of", "run"], "left_semi").select(*SNAPSHOT_COLUMNS)
