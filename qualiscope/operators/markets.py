"""Market actual trend, built from the ranked offender list.

The trend dates each returned site by its earliest period, so it is a view
of the offender list rather than a true daily series; only sites within the
ranking limit count.  Everything here runs over at most ``limit`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualiscope.functions.numeric import round_half_up
from qualiscope.operators.cells import dense_grid


def market_actual_trend(offenders: DataFrame) -> DataFrame:
    """Mean avg_actual per (first day, metric label) over dated offenders with an actual."""
    usable = offenders.filter(
        F.col("avg_actual").isNotNull()
        & ~F.isnan("avg_actual")
        & (F.col("avg_actual") != 0)
        & F.col("earliest_period").isNotNull()
    )
    return usable.groupBy(F.to_date("earliest_period").alias("day"), "metric").agg(
        F.avg("avg_actual").alias("value"), F.count(F.lit(1)).alias("count")
    )


def _active(trend: DataFrame, active: list[str] | None) -> DataFrame:
    return trend if active is None else trend.filter(F.col("metric").isin(list(active)))


def market_actual_stats(trend: DataFrame, active: list[str] | None = None) -> DataFrame:
    """Mean score, latest score, number of active labels and of active points.

    Without ``active`` the labels present in the trend are the active ones.
    """
    points = _active(trend, active)
    labels = F.countDistinct("metric") if active is None else F.lit(len(set(active))).cast("long")
    return points.agg(
        round_half_up(F.avg("value"), 2).alias("avg_score"),
        round_half_up(
            # Latest day first, then the smallest label.
            F.min_by("value", F.struct(F.negative(F.unix_date("day")), F.col("metric"))), 2
        ).alias("latest_score"),
        labels.alias("metric_count"),
        F.count(F.lit(1)).alias("point_count"),
    )


def market_actual_grid(trend: DataFrame, active: list[str] | None = None) -> DataFrame:
    """Label x day grid of the trend, null where a point is missing or zero.

    The label axis is the active labels (all present ones by default); the
    day axis is the days observed among active points.
    """
    points = _active(trend, active)
    if active is None:
        grid = dense_grid(points, [], "metric", "day", {"value": F.max("value")})
    else:
        labels = trend.sparkSession.createDataFrame([(m,) for m in dict.fromkeys(active)], "metric string")
        values = points.groupBy("metric", "day").agg(F.max("value").alias("value"))
        grid = labels.crossJoin(points.select("day").distinct()).join(values, ["metric", "day"], "left")
    return grid.select("metric", "day", F.nullif(F.col("value"), F.lit(0.0)).alias("value"))
