"""Traffic forecasts: hand-computed cases, and the backtest against the plain mean."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from qualiscope.operators import forecast
from qualiscope.plans import cell_jobs

AS_OF = dt.date(2025, 4, 1)  # a Tuesday


def day(back):
    return dt.datetime(2025, 4, 1) - dt.timedelta(days=back)


def volumes(spark, cells):
    rows = [("n", cell, ts, float(v)) for cell, days in cells.items() for ts, v in days]
    return spark.createDataFrame(rows, "node string, cell string, ts timestamp_ntz, volume_gb double")


def test_steady_cells_keep_their_level(spark):
    table = volumes(spark, {"a": [(day(b), 5) for b in range(1, 60)], "b": [(day(20), 2)], "c": [(day(3), 7)]})
    rows = forecast.cell_traffic_forecast(table, AS_OF).collect()
    tested = [r for r in rows if r["part"] == "backtest"]
    assert sorted(r["ts"] for r in tested) == [day(b) for b in range(14, 0, -1)]  # c has no earlier day
    assert {r["cell"] for r in tested} == {"a"}
    assert all(r["predicted_gb"] == pytest.approx(5) and r["volume_gb"] == 5 for r in tested)
    ahead = [r for r in rows if r["part"] == "forecast"]
    assert sorted({r["ts"] for r in ahead}) == [day(-b) for b in range(7)]
    assert len(ahead) == 21 and all(r["volume_gb"] is None for r in ahead)
    assert all(r["predicted_gb"] == pytest.approx(5, rel=0.1) for r in ahead if r["cell"] == "a")


def test_a_new_cell_follows_the_common_pattern(spark):
    weekend = lambda back: day(back).weekday() >= 5
    old = {f"c{i}": [(day(b), 10 if weekend(b) else 20) for b in range(1, 85)] for i in range(5)}
    found = forecast.cell_traffic_forecast(volumes(spark, old | {"new": [(day(1), 2)]}), AS_OF).filter("part = 'forecast'").collect()
    by_day = {(r["cell"], r["ts"].weekday()): r["predicted_gb"] for r in found}
    assert by_day["c0", 5] < 0.65 * by_day["c0", 1]
    assert by_day["new", 5] < 0.65 * by_day["new", 1]


def test_tested_days_teach_the_backtest_nothing(spark, sf001):
    table = forecast.daily_volumes(cell_jobs.cell_kpis(spark, sf001), AS_OF)
    changed = table.withColumn("volume_gb", F.when(F.col("ts") >= day(14), 1000.0).otherwise(F.col("volume_gb")))
    before, after = (
        {(r["node"], r["cell"], r["ts"]): r["predicted_gb"] for r in forecast.cell_traffic_forecast(t, AS_OF).filter("part = 'backtest'").collect()}
        for t in (table, changed)
    )
    assert before and before.keys() == after.keys()
    assert all(math.isclose(after[k], v, rel_tol=1e-9) for k, v in before.items())


def test_backtest_is_about_as_good_as_the_plain_mean(spark, sf001):
    rows = cell_jobs.cell_traffic_forecast(spark, sf001).collect()
    assert all(r["predicted_gb"] is not None and math.isfinite(r["predicted_gb"]) for r in rows)
    volumes = forecast.daily_volumes(cell_jobs.cell_kpis(spark, sf001), AS_OF)
    means = {(r[0], r[1]): r[2] for r in volumes.filter(F.col("ts") < day(14)).groupBy("node", "cell").agg(F.avg("volume_gb")).collect()}
    tested = [r for r in rows if r["part"] == "backtest"]
    ours = sum(abs(r["predicted_gb"] - r["volume_gb"]) for r in tested)
    assert ours <= 1.1 * sum(abs(means[r["node"], r["cell"]] - r["volume_gb"]) for r in tested)
