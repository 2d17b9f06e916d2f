"""Chronic offenders, failure jumps, congested cells, the site directory and feed health, by hand."""

import datetime as dt

import pytest

from qualiscope.operators import watch
from qualiscope.plans import watch_jobs
from qualiscope.sources.tables import SCHEMAS

METRIC, OTHER = "VOICE_CDR_RET_25", "ALLRAT_DDR_25"


def day(n):
    return dt.date(2025, 3, 1) + dt.timedelta(days=n - 1)


def row(site, n, failures=1.0, metric=METRIC, level="0-National", submarket="S", cluster="A", vendor="V"):
    at = dt.datetime.combine(day(n), dt.time())
    return (site, metric, level, at, at, failures, -1.0, None, None, submarket, cluster, vendor)


def test_runs_on_the_worst_list(spark):
    listed = [("1", day(n), 20.0 + n, "HIGH") for n in (1, 2, 3, 5)] + [("2", day(6), 7.0, "MEDIUM"), ("3", day(6), 1.0, "LOW")]
    found = watch.chronic_offenders(spark.createDataFrame(listed, "site_id string, as_of date, share_pct double, severity string"))
    assert [tuple(r) for r in found.orderBy("site_id").collect()] == [
        ("1", 4, 3, day(5), day(5), False, 25.0), ("2", 1, 1, day(6), day(6), True, 7.0),
    ]


def test_a_jump_is_measured_against_earlier_days_only(spark):
    rows = [row("1", n, float(n)) for n in range(1, 9)]  # median before day 9: 4.5
    rows += [row("1", 9, 10.0), row("1", 9, 13.0, OTHER), row("1", 9, float("nan")), row("1", 9, 99.0, level="1-Region")]
    rows += [row("2", n, 0.0) for n in range(1, 8)] + [row("2", 8, 1.0), row("2", 8, 1.0, OTHER)]  # usual level 0, equal metrics
    rows += [row("3", n, 1.0) for n in range(1, 7)] + [row("3", 7, 100.0)]  # six earlier days are too few
    rows += [row("4", n, 1.0) for n in range(1, 8)] + [row("4", 31, 100.0)]  # only five of them in the last 28 days
    feed = spark.createDataFrame(rows, SCHEMAS["contribution"])
    found = [tuple(r) for r in watch.site_failure_spikes(feed).orderBy("site_id").collect()]
    assert found == [("1", day(9), 23.0, 4.5, OTHER, 13.0), ("2", day(8), 2.0, 0.0, OTHER, 1.0)]


def test_busy_days_are_those_above_the_median(spark):
    rows = [("N", "c", "B", float(v), s) for v, s in ((1, 100.0), (2, 80.0), (3, 60.0), (4, 40.0))]
    rows += [("N", "c", "B", 9.0, 0.0), ("N", "c", "B", None, 5.0), ("M", "c", "B", 1.0, 5.0), ("M", "c", "B", 1.0, 5.0)]
    found = watch.cell_congestion(spark.createDataFrame(rows, "node string, cell string, band string, dl_gb double, dl_bearer_mbps double"))
    assert [tuple(r) for r in found.collect()] == [("N", "c", "B", 2, 2, 50.0, 90.0, pytest.approx(44.4444, abs=1e-3))]


def test_labels_carried_on_most_days_settle_the_directory(spark):
    rows = [row("1", n) for n in (1, 2, 3)] + [row("1", 4, cluster="B", vendor=None)] * 5
    rows += [row("2", 1, submarket=None, cluster="A"), row("2", 2, submarket=None, cluster="B", vendor=None), row("3", 1, submarket="T")]
    lines = spark.createDataFrame([("S", 1, " 1", "East")], "submarket string, line int, site_id string, district string")
    found = watch.site_directory(spark.createDataFrame(rows, SCHEMAS["contribution"]), lines).orderBy("site_id")
    assert [tuple(r) for r in found.collect()] == [
        ("1", "S", "A", "V", "East", day(1), day(4), 2), ("2", None, "B", "V", None, day(1), day(2), 2), ("3", "T", "A", "V", None, day(1), day(1), 1),
    ]


def test_feed_health_counts_repeats_and_empty_days(spark):
    nan = float("nan")
    scores = [(day(1), "M", METRIC, nan, 0.0, None, 1.0)] * 2 + [(day(1), "M", METRIC, nan, -0.0, None, 1.0), (day(1), None, METRIC, 1.0, 1.0, 1.0, 1.0)]
    outside = [(day(4), "M", METRIC, 1.0, 1.0, 1.0, 1.0), (day(0), "M", METRIC, 1.0, 1.0, 1.0, 1.0)]
    feeds = {"scorecard": spark.createDataFrame(scores + outside, SCHEMAS["scorecard"]), "contribution": spark.createDataFrame([row("1", 3), row("2", 3)], SCHEMAS["contribution"])}
    found = watch.feed_health(feeds, day(4), days=3).orderBy("feed", "day")
    assert [tuple(r) for r in found.collect()] == [
        ("contribution", day(1), 0, 0, 0, 0), ("contribution", day(2), 0, 0, 0, 0), ("contribution", day(3), 2, 0, 2, 4),
        ("scorecard", day(1), 4, 2, 1, 4), ("scorecard", day(2), 0, 0, 0, 0), ("scorecard", day(3), 0, 0, 0, 0),
    ]


def test_jobs_over_the_tables(spark, sf001):
    assert watch_jobs.feed_health(spark, sf001).count() == 540
    sites = watch_jobs.site_directory(spark, sf001)
    assert sites.count() == sites.select("site_id").distinct().count() > 0
    chronic = watch_jobs.chronic_offenders(spark, sf001)
    assert chronic.filter("longest_run > days_listed or run_start > run_end").isEmpty() and not chronic.isEmpty()
    cells = watch_jobs.cell_congestion(spark, sf001)
    assert cells.filter("busy_days > quiet_days").isEmpty() and not cells.isEmpty()
    assert watch_jobs.site_failure_spikes(spark, sf001).filter("failures <= 5 * usual").isEmpty()
