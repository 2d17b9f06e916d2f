"""The impact dashboard, the refreshed scorecard and where reports leave their second tables."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from qualiscope.operators import scorecard as sc
from qualiscope.plans import offender_jobs, scorecard_jobs
from qualiscope.sources.tables import SCHEMAS

A, B = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
METRIC = "LTE_IQI_NS_ESO_25"


def test_latest_value_and_totals_of_each_metric(spark):
    rows = [
        (A, None, METRIC, 1.0), (B, None, METRIC, 2.0), (B, None, METRIC, 4.0), (dt.date(2025, 3, 3), None, METRIC, None),
        (A, None, "UNKNOWN", None), (A, "M", "UNKNOWN", 5.0),
    ]
    scores = spark.createDataFrame([(d, m, c, None, None, v, 0.0) for d, m, c, v in rows], SCHEMAS["scorecard"])
    found = {(r.market, r.metric): r for r in sc.impact_report(scores).collect()}
    assert len(found) == 3
    known = found[None, METRIC]
    assert (known.rank, known.latest_day, known.latest_value, known.record_count) == (1, B, 4.0, 4)
    assert known.avg_value == pytest.approx(7 / 3) and known.metric_impact == known.total_impact > 0
    bare = found[None, "UNKNOWN"]
    assert (bare.avg_value, bare.latest_day, bare.latest_value, bare.metric_impact) == (None, None, None, 0.0)
    assert {r.market for r in sc.impact_report(scores, limit=1).collect()} == {None}


def test_fresh_rows_replace_every_stored_one(spark):
    stored = [(A, "M", METRIC, 1.0)] * 2 + [(A, "N", METRIC, 1.0)] * 2 + [(A, None, METRIC, 1.0)]
    stored = spark.createDataFrame([(d, m, c, None, None, v, -9.0) for d, m, c, v in stored], SCHEMAS["scorecard"])
    fresh = spark.createDataFrame([(A, "M", METRIC, None, None, None, None), (B, "M", METRIC, 1.0, 1.0, 1.0, None)], SCHEMAS["scorecard"])
    once = sc.refreshed_scorecard(stored, fresh)
    kept = [(A, None, 1.0, "kept"), (A, "N", 1.0, "kept"), (A, "N", 1.0, "kept")]
    order = ["status", "day", "market"]

    def seen(table):
        return [(r.day, r.market, r.value, r.status) for r in table.orderBy(*order).collect()]

    assert seen(once) == [*kept, (B, "M", 1.0, "new"), (A, "M", None, "updated")]
    assert seen(sc.refreshed_scorecard(once, fresh)) == [*kept, (A, "M", None, "updated"), (B, "M", 1.0, "updated")]
    assert once.filter("impact < 0").isEmpty()


def test_reports_leave_their_other_tables_where_told(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report = scorecard_jobs.impact_dashboard_report(spark, sf001, os.path.join(folder, "impact"))
    totals = report.groupBy("market", "total_impact").agg(F.sum("metric_impact").alias("sum"))
    assert totals.count() == scorecard_jobs.market_impact_ranking(spark, sf001).count() > 0
    assert totals.filter("abs(sum - total_impact) > 0.06").isEmpty()
    for name in ("market_detail", "metric_trend", "impact_summary", "worst_markets"):
        assert not spark.read.parquet(os.path.join(folder, "impact", f"{name}.parquet")).isEmpty()
    offender_jobs.submarket_offender_report(spark, sf001, folder=os.path.join(folder, "offenders"))
    assert not spark.read.parquet(os.path.join(folder, "offenders", "market_actual_trend.parquet")).isEmpty()


def test_refresh_over_the_tables(spark, sf001):
    fresh = scorecard_jobs.metric_rollup(spark, sf001).count()
    assert scorecard_jobs.scorecard_refresh(spark, sf001).filter("status != 'kept'").count() == fresh
