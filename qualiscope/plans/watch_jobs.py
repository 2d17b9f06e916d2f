"""Jobs that watch sites, cells and feeds over time: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from qualiscope.operators import site_groups, watch
from qualiscope.plans import cell_jobs, offender_jobs
from qualiscope.sources.sinks import stored_copy
from qualiscope.sources.tables import Tables

AS_OF = dt.date(2025, 4, 1)


def chronic_offenders(spark: SparkSession, root: str) -> DataFrame:
    """Which sites keep hurting the national index, and since when."""
    return watch.chronic_offenders(offender_jobs.daily_offender_snapshots(spark, root))


def site_failure_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Alert list: days on which a site failed far more than it usually does."""
    return watch.site_failure_spikes(Tables(spark, root).contribution)


def site_problem_groups(spark: SparkSession, root: str) -> DataFrame:
    """Sites grouped by their mix of failing metrics, to plan one remedy for many."""
    profiles = site_groups.failure_profiles(Tables(spark, root).contribution)
    return site_groups.problem_groups(stored_copy(profiles, "failure_profiles"))


def cell_congestion(spark: SparkSession, root: str) -> DataFrame:
    """Which cells slow down when they are busy, and so need capacity."""
    return watch.cell_congestion(cell_jobs.base(spark, root))


def site_directory(spark: SparkSession, root: str) -> DataFrame:
    """Build the site directory and write it as a table."""
    t = Tables(spark, root)
    return stored_copy(watch.site_directory(t.contribution, t.district_map), "site_directory")


def feed_health(spark: SparkSession, root: str) -> DataFrame:
    """Daily health of all feeds over the last 90 days, to be read before reports are run."""
    t = Tables(spark, root)
    return watch.feed_health({name: getattr(t, name) for name in watch.FEEDS}, AS_OF)
