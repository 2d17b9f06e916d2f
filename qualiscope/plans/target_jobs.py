"""Market target jobs over a data folder: each takes (spark, root)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from qualiscope.operators import markets as mk
from qualiscope.operators import offenders as off
from qualiscope.operators import targets as tg
from qualiscope.plans.report import report_sections
from qualiscope.sources.sinks import stored_copy
from qualiscope.sources.tables import Tables

AS_OF = dt.date(2025, 4, 1)


def _weekly(spark: SparkSession, root: str) -> DataFrame:
    return tg.weekly_targets(Tables(spark, root).targets, as_of=AS_OF)


def weekly_targets(spark: SparkSession, root: str) -> DataFrame:
    """Level-3 weekly targets of the twelve weeks up to 2025-04-01, with geography and week labels."""
    return _weekly(spark, root)


def targets_latest_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Weekly targets of the twelve weeks up to the newest target week of the table."""
    return tg.targets_latest_weeks(Tables(spark, root).targets)


def target_series_default(spark: SparkSession, root: str) -> DataFrame:
    """Each submarket's default target series: the first that is not an overall score."""
    return tg.target_series_default(_weekly(spark, root))


def target_stats(spark: SparkSession, root: str) -> DataFrame:
    """Current week, mean green target of the default series, points and series."""
    return tg.target_stats(_weekly(spark, root))


def overall_targets(spark: SparkSession, root: str) -> DataFrame:
    """Per week, the green, yellow and year-over-year targets of the two overall scores."""
    return tg.overall_targets(_weekly(spark, root))


def latest_overall_targets(spark: SparkSession, root: str) -> DataFrame:
    """The target panel of the latest week; zero reads as missing."""
    return tg.latest_overall_targets(tg.overall_targets(_weekly(spark, root)))


def target_grid(spark: SparkSession, root: str) -> DataFrame:
    """Series-by-week grid of the six target values, gaps left empty."""
    return tg.target_grid(_weekly(spark, root))


def geo_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Region, area and submarket hierarchy from the target reporting keys."""
    return tg.geo_hierarchy(Tables(spark, root).targets)


def market_page(
    targets: DataFrame,
    contribution: DataFrame,
    district_map: DataFrame,
    submarket: str | None = None,
    weeks: int = 12,
    as_of=AS_OF,
) -> DataFrame:
    """The market page of a submarket (every submarket when none is named).

    The weekly targets and the offender list are computed once and stored;
    the sections read the stored copies.
    """
    weekly = stored_copy(tg.weekly_targets(targets, submarket, weeks=weeks, as_of=as_of), "weekly_targets")
    overall = tg.overall_targets(weekly)
    offenders = stored_copy(off.site_offenders(contribution, district_map, submarket=submarket), "offenders")
    trend = mk.market_actual_trend(offenders)
    return report_sections(
        {
            "weekly_targets": weekly,
            "default_series": tg.target_series_default(weekly),
            "target_stats": tg.target_stats(weekly),
            "overall_targets": overall,
            "latest_overall": tg.latest_overall_targets(overall),
            "target_grid": tg.target_grid(weekly),
            "actual_trend": trend,
            "actual_stats": mk.market_actual_stats(trend),
            "actual_grid": mk.market_actual_grid(trend),
            "hierarchy": tg.geo_hierarchy(targets, submarket=submarket),
        }
    )


def market_targets_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole market page of every submarket as one sectioned result."""
    t = Tables(spark, root)
    return market_page(t.targets, t.contribution, t.district_map)


def target_attainment(spark: SparkSession, root: str) -> DataFrame:
    """Whether each submarket met its weekly target of every metric."""
    t = Tables(spark, root)
    return tg.target_attainment(t.targets, t.contribution)
