"""Alerts, comparisons and the side-by-side offender page, on small rows made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from qualiscope.functions.impact import impact
from qualiscope.operators import correlation, scorecard, targets
from qualiscope.plans import offender_jobs, scorecard_jobs
from qualiscope.sources.tables import SCHEMAS
from tests.test_hand_cases import contribution

NAN = float("nan")
DAY = dt.date(2025, 3, 2)


def later(days):
    return DAY + dt.timedelta(days=days)


def test_breaches_form_runs_of_days(spark):
    rows = [(0, 0.8, 0.9), (1, 0.7, 0.9), (1, 0.95, 0.9), (2, 0.9, 0.9), (3, 0.5, 0.9), (5, 0.8, 0.9), (6, None, 0.9), (7, NAN, 0.9), (8, 0.8, NAN)]
    frame = spark.createDataFrame(
        [(later(d), later(d), 2, "R,M", "CQI2025", actual, None, yellow, None) for d, actual, yellow in rows]
        + [(DAY, DAY, 3, None, "CQI2025", 0.1, None, 0.2, None)] * 2
        + [(DAY, later(6), 3, None, "CQI2025", 0.1, None, 0.2, None)],
        SCHEMAS["index_status"],
    )
    found = sorted((r.reporting_level, r.first_day, r.last_day, r.days, round(r.worst_gap, 6), r.ongoing) for r in scorecard.index_breaches(frame).collect())
    assert found == [
        (2, DAY, later(1), 2, 20.0, False), (2, later(3), later(3), 1, 40.0, False), (2, later(5), later(5), 1, 10.0, False),
        (3, DAY, DAY, 1, 10.0, True),
    ]


def test_scorecard_history_keeps_grains_and_levels_apart(spark, sf001):
    dim = spark.createDataFrame([(1, "ALLRAT_DACC_25"), (2, "ALLRAT_DACC_25"), (3, "OTHER")], SCHEMAS["metric_dim"])
    facts = [
        (1, DAY, DAY, 0, "National", 1.0, 4.0), (2, DAY, DAY, 0, "National", 1.0, None), (1, DAY, later(6), 3, "R,M, S", 3.0, 0.0),
        (1, DAY, None, 2, "R,M,C1", 1.0, 2.0), (1, DAY, None, 2, "R,M,C2", 2.0, 2.0), (1, DAY, later(3), 1, "R", 1.0, 1.0),
        (3, DAY, DAY, 1, "R", 1.0, 1.0), (9, DAY, DAY, 1, "R", 1.0, 1.0), (1, DAY, DAY, 4, "R", 1.0, 1.0),
    ]
    found = scorecard.scorecard_history(spark.createDataFrame(facts, SCHEMAS["metric_facts"]), dim).collect()
    assert sorted((r.reporting_level, r.grain, r.area, r.num, r.den, r.value) for r in found) == [
        (0, "daily", "National", 2.0, 4.0, 0.5), (2, "monthly", "M", 3.0, 4.0, 0.75), (3, "weekly", " S", 3.0, 0.0, None),
    ]
    daily = scorecard_jobs.scorecard_history(spark, sf001).filter("reporting_level = 2 and grain = 'daily' and period_start >= '2025-01-01'")
    rolled = scorecard_jobs.metric_rollup(spark, sf001)
    key = ["day", "market", "metric"]
    both = rolled.join(daily.selectExpr("period_start as day", "area as market", "metric", "num as n"), key)
    assert both.filter("num <=> n or abs(num - n) <= 1e-9 * abs(num)").count() == rolled.count() == daily.count()


def test_change_names_the_metric_that_rose_most(spark):
    ns, ret = "LTE_IQI_NS_ESO_25", "VOICE_CDR_RET_25"
    as_of = later(10)
    rows = [("A", ns, 4, 0.01), ("A", ns, 9, 0.03), ("A", ret, 0, 0.02), ("A", ret, 9, 0.02), ("A", "NO_CURVE", 9, 1.0), (None, ns, 0, 0.5), (None, ns, 5, 0.1)]
    rows += [("B", ns, 9, 0.5), ("A", ns, 10, 9.0), ("A", ns, -1, 9.0), ("A", ns, 4, None)]
    frame = spark.createDataFrame([(later(d), m, metric, None, None, v, 99.0) for m, metric, d, v in rows], SCHEMAS["scorecard"])
    points = {v: spark.range(1).select(impact(F.lit(ns), F.lit(v))).first()[0] for v in (0.01, 0.03)}
    first, second = scorecard.market_change_drivers(frame, as_of, days=5).orderBy("rank").collect()
    assert (first.market, first.driver, second.market, second.driver) == ("A", ns, None, ns)
    assert first.change == pytest.approx(points[0.03] - points[0.01]) == pytest.approx(first.driver_change)
    assert second.change < 0 and second.driver_change == pytest.approx(second.change)


def test_targets_are_met_or_missed(spark):
    code = "VOICE_CDR_RET_25"
    goals = [(DAY, "R,M, SUB A", 90.0, 80.0), (DAY, "R,M,SUB A", 88.0, 0.0), (later(7), "R,M,SUB A", 70.0, NAN), (DAY, "R,M", 1.0, 1.0), (later(-7), "R,M,SUB A", 88.0, 1.0)]
    frame = spark.createDataFrame(
        [(w, 3, key, f"{code}_CQI25", None, None, None, None, None, g, y, None) for w, key, g, y in goals], SCHEMAS["targets"]
    )
    # The helper gives every row 88 actual index points.
    feed = contribution(spark, [("S1", code, "3-Submarket", later(d), 1.0, 1.0) for d in (-7, 0, 6, 7)] + [("S1", code, "0-National", DAY, 1.0, 1.0)])
    found = targets.target_attainment(frame, feed).orderBy("week").collect()
    assert [(r.green, r.yellow, r.actual, r.row_count, r.gap, r.status) for r in found] == [
        (88.0, 1.0, 88.0, 1, 0.0, "GREEN"), (90.0, 80.0, 88.0, 2, -2.0, "YELLOW"), (70.0, None, 88.0, 1, 18.0, None),
    ]


def test_correlation_of_site_means(spark):
    a, b, c, d = "ALLRAT_DACC_25", "ALLRAT_DDR_25", "LTE_IQI_RSRP_25", "VOICE_CDR_RET_25"
    rows = [(f"S{i}", a, "0-National", DAY, float(i), 0.0) for i in (1, 2, 3)] + [(f"S{i}", b, "0-National", DAY, 2.0 * i, 0.0) for i in (1, 2, 3)]
    rows += [(f"S{i}", c, "0-National", DAY, 5.0, 0.0) for i in (1, 2)] + [("S9", d, "0-National", DAY, 1.0, 0.0), ("S1", d, "0-National", DAY, NAN, 0.0)]
    found = {(r.metric_a, r.metric_b): (r.site_count, r.correlation) for r in correlation.metric_correlation(contribution(spark, rows)).collect()}
    assert found.pop((a, b)) == (3, pytest.approx(1.0))
    assert found == {(a, c): (2, None), (b, c): (2, None), (a, d): (0, None), (b, d): (0, None), (c, d): (0, None)}


def test_offender_page_holds_both_rankings(spark):
    code = "VOICE_CDR_RET_25"
    rows = [("S1", code, "3-Submarket", DAY, 1.0, -9.0), ("S2", code, "3-Submarket", DAY, 50.0, -1.0), ("S3", code, "3-Submarket", DAY, 99.0, -99.0)]
    places = spark.createDataFrame([("SUB A", 1, "S1", "North"), ("SUB A", 2, "S2", " North"), ("SUB A", 3, "S3", "East")], SCHEMAS["district_map"])
    page, trend = offender_jobs.offender_page(contribution(spark, rows), places, "SUB A", ["North", "North"])
    found = {r.site_id: (r.district, r.contribution_rank, r.contribution_share_pct, r.failures_rank, r.failures_severity) for r in page.collect()}
    assert found == {"S1": ("North", 1, 90.0, 2, "MEDIUM"), "S2": ("North", 2, 10.0, 1, "CRITICAL")}
    assert trend.count() > 0
    short, _ = offender_jobs.offender_page(contribution(spark, rows), places, "SUB A", ["Nowhere"], limit=1)
    assert [(r.site_id, r.contribution_rank, r.failures_rank) for r in short.collect()] == [("S3", 1, 1)]
