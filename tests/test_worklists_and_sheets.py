"""District worklists, the impact sheet and measures that arrive as text, by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from qualiscope.functions.labels import failures_label
from qualiscope.functions.numeric import clean_nonnegative, clean_signed
from qualiscope.operators import offenders, scorecard
from qualiscope.plans import offender_jobs, scorecard_jobs
from qualiscope.sources.tables import SCHEMAS


def test_each_district_has_its_own_ranking(spark):
    day, metric = dt.datetime(2025, 3, 1), "VOICE_CDR_RET_25"

    def row(site, contribution, failures, submarket="S", level="1-Region", code=metric, vendor="V1"):
        return (site, code, level, day, day, failures, contribution, None, None, submarket, "C", vendor)

    rows = [
        row("1", -1.0, 5.0), row("1", -3.0, -7.0, level=None, vendor="V2"), row("2", -2.5, float("nan")), row("3", None, 1.0),
        row("4", -9.0, 1.0), row("5", -9.0, 1.0), row("1", -9.0, 1.0, submarket="T"), row("2", -9.0, 1.0, code="OTHER"),
    ]
    districts = [("S", 1, "1", "East"), ("S", 2, " 2 ", "East "), ("S", 3, "3", "East"), ("S", 4, "4", ""), ("S", 5, "6", "West")]
    found = offenders.district_worklists(
        spark.createDataFrame(rows, SCHEMAS["contribution"]), spark.createDataFrame(districts, SCHEMAS["district_map"])
    ).orderBy("rank").collect()
    assert [(r.district, r.rank, r.site_id, r.avg_contribution, r.total_failures, r.record_count, r.vendor) for r in found] == [
        ("East", 1, "2", -2.5, 0.0, 1, "V1"), ("East", 2, "1", -2.0, 0.0, 2, "V2"), ("East", 3, "3", 0.0, 1.0, 1, "V1"),
    ]
    assert {r.metric for r in found} != {metric}  # shown by its label


def test_sheet_adds_the_columns_that_have_a_value(spark):
    day = dt.date(2025, 3, 1)
    rows = [(day, "M", "LTE_IQI_NS_ESO_25", 3.0), (day, "M", "LTE_IQI_QUALITY_25", None), (day, "M", "ALLRAT_UL_TPUT_25", 1.5), (day, "N", "LTE_PS_DVOL_25", 0.0)]
    sheet = {r.market: r for r in scorecard.impact_sheet(spark.createDataFrame(rows, "day date, market string, metric string, impact double")).collect()}
    assert (sheet["M"].total_impact, sheet["M"].metric_count, sheet["M"].ns_eso_impact, sheet["M"].quality_impact) == (4.5, 2, 3.0, None)
    assert (sheet["N"].total_impact, sheet["N"].metric_count) == (0.0, 0)


def test_sheet_and_worklists_over_the_tables(spark, sf001):
    rollup = scorecard_jobs.metric_rollup(spark, sf001)
    sheet = scorecard_jobs.impact_sheet(spark, sf001)
    assert sheet.count() == rollup.select("day", "market").distinct().count()
    assert sheet.agg(F.sum("total_impact")).first()[0] == pytest.approx(rollup.agg(F.sum("impact")).first()[0])
    lists = offender_jobs.district_worklists(spark, sf001)
    assert lists.groupBy("submarket", "district", "metric", "site_id").count().filter("count > 1").isEmpty()
    assert lists.filter("rank = 1").count() == lists.select("submarket", "district", "metric").distinct().count() > 0


def test_measures_that_arrive_as_text(spark):
    rows = spark.createDataFrame([("12.5",), (" 1.5e-05 ",), ("x",), (" ",), ("-2",), ("NaN",), (None,)], "v string")
    got = rows.select(clean_nonnegative("v"), clean_signed("v")).collect()
    assert [tuple(r) for r in got] == [(12.5, 12.5), (1.5e-05, 1.5e-05), (0, 0), (0, 0), (0, -2.0), (0, 0), (0, 0)]


def test_site_page_labels_are_not_rounded(spark):
    rows = spark.createDataFrame([(999.5,), (1000.0,), (12.0,), (0.0,), (100.25,), (1250000.0,), (-3.0,), (None,)], "v double")
    got = [r[0] for r in rows.select(failures_label("v", rounded=False)).collect()]
    assert got == ["999.5", "1K", "12", "0", "100.25", "1.3M", "0", "0"]
    assert rows.select(failures_label("v")).first()[0] == "1K"
