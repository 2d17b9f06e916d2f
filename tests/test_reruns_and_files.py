"""Reruns, replays and hand-written files."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from qualiscope.functions.numeric import round_half_up
from qualiscope.operators import drilldown, scorecard, snapshots
from qualiscope.plans import offender_jobs, site_jobs
from qualiscope.sources import files
from qualiscope.sources.tables import SCHEMAS, read_table
from tests.test_plans import final_plan


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize(
    "job",
    [offender_jobs.site_offenders, offender_jobs.site_metric_offenders, offender_jobs.site_offenders_by_failures],
    ids=lambda f: f.__name__,
)
def test_rankings_read_the_feed_once(spark, sf001, job):
    scans = [line for line in final_plan(job(spark, sf001)).splitlines() if "Scan parquet" in line and "contribution" in line]
    assert len(scans) == 1


def test_a_rerun_replaces_its_day_even_by_nothing(spark, sf001):
    feed = read_table(spark, sf001, "contribution").filter(F.col("period_start") >= F.lit("2025-03-28").cast("timestamp_ntz"))
    path = os.path.join(scratch(), "snapshots")
    snapshots.backfill_snapshots(feed, path)
    before = {r.as_of for r in snapshots.read_snapshots(spark, path).collect()}
    day = max(before)
    # The same feed, with no national rows left to rank.
    none = feed.withColumn("focus_level", F.lit("2-Market"))
    snapshots.backfill_snapshots(none, path, rerun=[day])
    assert {r.as_of for r in snapshots.read_snapshots(spark, path).collect()} == before - {day}
    # A run that broke off has left data but no record.
    half = spark.read.parquet(path).limit(1).withColumns({"run": F.lit("99999999999999999999999"), "as_of": F.lit(day)})
    half.write.mode("append").partitionBy("as_of", "run").parquet(path)
    assert day not in {r.as_of for r in snapshots.read_snapshots(spark, path).collect()}


def test_district_files_follow_csv_rules(spark):
    folder = scratch()
    with open(os.path.join(folder, "North Bay.csv"), "w", newline="") as out:
        out.write('1,"he said ""x"", ok"\r\n\r\n2,"two\nlines"\n3, "plain\n4\n5,\n')
    found = {r.site_id: (r.line, r.district) for r in files.read_district_files(spark, folder).collect()}
    assert found == {"1": (1, 'he said "x", ok'), "2": (3, "two\nlines"), "3": (4, ' "plain'), "4": (5, None), "5": (6, "")}


def test_cluster_mapping_goes_by_header_names(spark):
    path = os.path.join(scratch(), "map.csv")
    with open(path, "w") as out:
        out.write('cluster,note,submarket\n"say ""x"", b",n,North Bay\n')
    assert [tuple(r) for r in files.read_cluster_map(spark, path).collect()] == [("North Bay", 'say "x", b')]


def test_export_has_blank_fields_not_nulls(spark, sf001):
    rows = site_jobs.offender_export_csv(spark, sf001).select("filtered_districts", "cluster", "submarket").collect()
    assert rows and all(v is not None for r in rows for v in r) and {r.filtered_districts for r in rows} == {""}


def test_chosen_labels_are_all_counted(spark):
    daily = spark.createDataFrame([("1", "A", 2.0), ("1", "C", 9.0)], "site_id string, metric_label string, avg_failures double")
    assert tuple(drilldown.site_series_stats(daily, ["A", "B"]).first()) == ("1", 2.0, 2.0, 1, 2)


def test_markets_without_values_have_lost_nothing(spark):
    rows = [(dt.date(2025, 3, 1), "M", "CQI2025", None, None, None, None)]
    table = spark.createDataFrame(rows, SCHEMAS["scorecard"])
    assert scorecard.worst_markets(table).first().impact == 0.0
    assert scorecard.market_detail(table).first().day_total_impact == 0.0


def test_rounding_reaches_the_last_fractions(spark):
    value = float(1 << 51) + 0.5
    assert spark.range(1).select(round_half_up(F.lit(value))).first()[0] == float(1 << 51) + 1
