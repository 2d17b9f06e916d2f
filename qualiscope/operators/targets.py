"""Weekly market targets and the market page built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualiscope.catalog import OVERALL_SERIES, SITE_CATALOG
from qualiscope.functions.numeric import is_finite, round_half_up
from qualiscope.functions.periods import as_date, at_level, key_parts3, week_label
from qualiscope.functions.util import strip_space

TARGET_VALUES = ["raw_green", "raw_yellow", "raw_yoy", "index_green", "index_yellow", "index_yoy"]
WEEKLY_COLUMNS = [
    "week", "week_label", "reporting_level", "reporting_key", "metric", "index_metric", "series", "scorecard",
    *TARGET_VALUES, "region", "area", "submarket",
]


def _submarket_rows(targets: DataFrame, submarket: str | None, metric: str | None) -> DataFrame:
    rows = targets.filter(F.col("reporting_level") == 3)
    if submarket:
        # A literal suffix match: no LIKE wildcards are interpreted.
        rows = rows.filter(F.col("reporting_key").endswith("," + submarket))
    if metric:
        rows = rows.filter(F.col("index_metric") == metric)
    return rows


def _decorate(rows: DataFrame) -> DataFrame:
    region, area, submarket = key_parts3("reporting_key")
    series = F.when(
        F.col("index_metric").isNull() | (F.col("index_metric") == ""), F.col("metric")
    ).otherwise(F.col("index_metric"))
    return rows.select(
        "*",
        week_label("week").alias("week_label"),
        series.alias("series"),
        region.alias("region"),
        area.alias("area"),
        submarket.alias("submarket"),
    ).select(*WEEKLY_COLUMNS)


def weekly_targets(
    targets: DataFrame, submarket: str | None = None, metric: str | None = None, weeks: int = 12,
    as_of=dt.date(2025, 4, 1),
) -> DataFrame:
    """Targets of the last ``weeks`` weeks up to ``as_of`` (weeks + 1 Sundays may appear)."""
    end = as_date(as_of)
    rows = _submarket_rows(targets, submarket, metric).filter(
        (F.col("week") >= F.lit(end - dt.timedelta(days=7 * weeks))) & (F.col("week") <= F.lit(end))
    )
    return _decorate(rows)


def targets_latest_weeks(
    targets: DataFrame, submarket: str | None = None, metric: str | None = None, weeks: int = 12
) -> DataFrame:
    """Targets anchored on the newest level-3 week of the whole table, no upper bound."""
    newest = targets.filter(F.col("reporting_level") == 3).agg(F.max("week").alias("_newest"))
    rows = (
        _submarket_rows(targets, submarket, metric)
        # One-row scalar: safe to broadcast.
        .crossJoin(F.broadcast(newest))
        .filter(F.col("week") >= F.date_sub(F.col("_newest"), 7 * weeks))
        .drop("_newest")
    )
    return _decorate(rows)


def _is_overall(c) -> F.Column:
    return F.col(c).isin(list(OVERALL_SERIES))


def target_series_default(weekly: DataFrame) -> DataFrame:
    """Per submarket, the first non-overall series by week, index_metric (nulls last), metric."""
    first = (
        weekly.filter(~_is_overall("series"))
        .groupBy("submarket")
        .agg(
            F.min_by(
                "series",
                F.struct(
                    F.col("week"), F.col("index_metric").isNull(), F.col("index_metric"), F.col("metric")
                ),
            ).alias("series")
        )
    )
    counts = weekly.groupBy("submarket").agg(F.countDistinct("series").alias("series_count"))
    return counts.join(first, counts["submarket"].eqNullSafe(first["submarket"]), "left").select(
        counts["submarket"], first["series"], counts["series_count"]
    )


def target_stats(weekly: DataFrame, active: list[str] | None = None) -> DataFrame:
    """Current week, mean green target of the shown series, points and series.

    Without ``active`` the shown series are each submarket's default series.
    """
    if active is None:
        shown = target_series_default(weekly).filter(F.col("series").isNotNull()).select("series").distinct()
        flagged = weekly.join(shown.withColumn("_on", F.lit(True)), ["series"], "left")
        is_active = F.coalesce(F.col("_on"), F.lit(False))
        n_active = shown.agg(F.count(F.lit(1)).alias("metric_count"))
    else:
        flagged = weekly
        is_active = F.col("series").isin(list(active))
        n_active = weekly.sparkSession.range(1).select(F.lit(len(set(active))).cast("long").alias("metric_count"))
    stats = flagged.agg(
        F.max("week").alias("current_week"),
        round_half_up(F.avg(F.when(is_active, F.col("index_green"))), 2).alias("avg_green_target"),
        F.count_if(is_active).alias("point_count"),
    )
    return stats.crossJoin(n_active).select("current_week", "avg_green_target", "point_count", "metric_count")


def overall_targets(weekly: DataFrame) -> DataFrame:
    """Green, yellow and yoy index targets of the two overall series per week."""
    cqi, cqg = OVERALL_SERIES
    rows = weekly.filter(_is_overall("series"))
    aggs = []
    for series, prefix in ((cqi, "cqi"), (cqg, "cqg")):
        for col, suffix in (("index_green", "green"), ("index_yellow", "yellow"), ("index_yoy", "yoy")):
            aggs.append(F.max(F.when(F.col("series") == series, F.col(col))).alias(f"{prefix}_{suffix}"))
    return rows.groupBy("week").agg(*aggs)


def latest_overall_targets(overall: DataFrame) -> DataFrame:
    """Target panel of the latest week; 0 reads as missing."""
    latest = overall.orderBy(F.col("week").desc()).limit(1)

    def shown(c):
        return round_half_up(F.nullif(F.col(c), F.lit(0.0)), 2)

    return latest.select(
        "week",
        shown("cqg_green").alias("green_target"),
        shown("cqi_yellow").alias("yellow_target"),
        shown("cqi_yoy").alias("yoy_target"),
        shown("cqi_green").alias("latest_score"),
    )


def target_grid(weekly: DataFrame, active: list[str] | None = None) -> DataFrame:
    """Series x week grid of the six targets; weeks come from all rows, gaps stay null."""
    series = weekly.select("series").distinct()
    if active is not None:
        series = weekly.sparkSession.createDataFrame([(s,) for s in dict.fromkeys(active)], "series string")
    weeks = weekly.select("week").distinct()
    values = weekly.groupBy("series", "week").agg(*[F.max(c).alias(c) for c in TARGET_VALUES])
    return series.crossJoin(weeks).join(values, ["series", "week"], "left").select("series", "week", *TARGET_VALUES)


def geo_hierarchy(
    targets: DataFrame, region: str | None = None, area: str | None = None, submarket: str | None = None
) -> DataFrame:
    """Distinct (region, area, submarket) from level-3 keys with three or more parts."""
    r, a, s = key_parts3("reporting_key")
    keys = targets.filter(F.col("reporting_level") == 3).select("reporting_key").distinct()
    out = keys.select(r.alias("region"), a.alias("area"), s.alias("submarket")).filter(F.col("region").isNotNull())
    for name, value in (("region", region), ("area", area), ("submarket", submarket)):
        if value is not None:
            out = out.filter(F.col(name) == value)
    return out.distinct()


def target_attainment(targets: DataFrame, contribution: DataFrame) -> DataFrame:
    """Each submarket's mean actual index points of a week against that week's metric targets.

    The feed is summed per submarket, metric and day first, so only those sums
    meet the targets' weeks.  Weeks without actuals stay, without a status.
    """

    def goal(column: str) -> F.Column:
        stated = ~F.isnan(column) & (F.col(column) != 0)
        return F.max(F.when(stated, F.col(column)))

    goals = (
        targets.filter((F.col("reporting_level") == 3) & F.col("metric").isin([f"{m}_CQI25" for m in SITE_CATALOG]))
        .select(
            "week", strip_space(key_parts3("reporting_key")[2]).alias("submarket"),
            F.regexp_replace("metric", "_CQI25$", "").alias("metric"), "index_green", "index_yellow",
        )
        .filter(F.col("submarket").isNotNull())
        .groupBy("week", "submarket", "metric")
        .agg(goal("index_green").alias("green"), goal("index_yellow").alias("yellow"))
    )
    day = F.to_date("period_start")
    daily = (
        contribution.filter(at_level("focus_level", 3) & F.col("metric").isin(list(SITE_CATALOG)))
        .filter((F.to_date("period_end") == day) & is_finite("actual") & (F.col("actual") != 0))
        .groupBy("submarket", "metric", day.alias("day"))
        .agg(F.sum("actual").alias("_sum"), F.count(F.lit(1)).alias("_rows"))
    )
    compared = (
        goals.withColumn("day", F.explode(F.sequence("week", F.date_add("week", 6))))
        .join(daily, ["submarket", "metric", "day"], "left")
        .groupBy("week", "submarket", "metric", "green", "yellow")
        .agg((F.sum("_sum") / F.sum("_rows")).alias("actual"), F.coalesce(F.sum("_rows"), F.lit(0)).alias("row_count"))
    )
    known = F.col("actual").isNotNull() & F.col("green").isNotNull() & F.col("yellow").isNotNull()
    status = (
        F.when(~known, F.lit(None))
        .when(F.col("actual") >= F.col("green"), F.lit("GREEN"))
        .when(F.col("actual") >= F.col("yellow"), F.lit("YELLOW"))
        .otherwise(F.lit("RED"))
    )
    return compared.select(
        "week", "submarket", "metric", "green", "yellow", "actual", "row_count",
        (F.col("actual") - F.col("green")).alias("gap"), status.alias("status"),
    )
