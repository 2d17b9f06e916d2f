"""Watching the network over time: chronic offenders, sudden jumps, congested cells, and the feeds themselves."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qualiscope.catalog import LEVEL_NATIONAL, SITE_CATALOG
from qualiscope.functions.numeric import clean_nonnegative, is_finite
from qualiscope.functions.periods import as_date, at_level
from qualiscope.operators.lookups import attach_district

# Per feed: the column that dates its rows, and the columns that name what they are about.
FEEDS = {
    "contribution": ("period_start", ["site_id"]),
    "metric_facts": ("period_start", ["reporting_key"]),
    "index_status": ("period_start", ["reporting_key"]),
    "scorecard": ("day", ["market"]),
    "cell_counters": ("ts", ["node", "cell"]),
    "cell_dual_counters": ("ts", ["node", "cell"]),
}


def chronic_offenders(snapshots: DataFrame, listed=("MEDIUM", "HIGH", "CRITICAL")) -> DataFrame:
    """How often, and for how long without a break, each site was on the daily worst list.

    A site is listed on a day if its severity in that day's snapshot is one of
    ``listed``.  A run ends with the first calendar day on which the site isn't
    listed, also where that day has no snapshot; ``ongoing`` marks sites still
    listed in the newest snapshot.
    """
    days = snapshots.filter(F.col("severity").isin(*listed)).groupBy("site_id", "as_of").agg(F.max("share_pct").alias("share_pct"))
    # Within a run the day and its number grow together.
    number = F.row_number().over(Window.partitionBy("site_id").orderBy("as_of"))
    runs = days.withColumn("run", F.date_sub("as_of", number)).groupBy("site_id", "run").agg(
        F.count(F.lit(1)).alias("days"), F.min("as_of").alias("first"), F.max("as_of").alias("last"), F.max("share_pct").alias("share_pct")
    )
    sites = runs.groupBy("site_id").agg(
        F.sum("days").alias("days_listed"), F.max("days").alias("longest_run"),
        F.max("first").alias("run_start"), F.max("last").alias("run_end"), F.max("share_pct").alias("peak_share_pct"),
    )
    newest = snapshots.agg(F.max("as_of").alias("newest"))  # one row
    return sites.crossJoin(F.broadcast(newest)).select(
        "site_id", "days_listed", "longest_run", "run_start", "run_end",
        (F.col("run_end") == F.col("newest")).alias("ongoing"), "peak_share_pct",
    )


def site_failure_spikes(contribution: DataFrame, days: int = 28, min_days: int = 7, factor: float = 5.0) -> DataFrame:
    """Days on which a site's failures were more than ``factor`` times its usual level, and the metric behind most of them.

    The usual level is the median of the site's values on the ``days`` calendar
    days before.  Days without rows have no value, and a day with fewer than
    ``min_days`` earlier values is never reported.  Only earlier days count, so
    later data doesn't change what was reported.
    """
    rows = contribution.filter(
        at_level("focus_level", LEVEL_NATIONAL) & F.col("metric").isin(list(SITE_CATALOG))
        & (F.to_date("period_end") == F.to_date("period_start"))
    )
    per_metric = rows.groupBy("site_id", F.to_date("period_start").alias("day"), "metric").agg(
        F.sum(clean_nonnegative("extra_failures")).alias("failures")
    )
    # The least of the negated sums: most failures first, then the first code.
    most = F.min(F.struct((F.lit(0.0) - F.col("failures")).alias("less"), "metric"))
    per_day = per_metric.groupBy("site_id", "day").agg(F.sum("failures").alias("failures"), most.alias("most"))
    before = Window.partitionBy("site_id").orderBy("number").rangeBetween(-days, -1)
    usual = per_day.withColumn("number", F.unix_date("day")).withColumn("usual", F.percentile("failures", F.lit(0.5)).over(before)).withColumn("n", F.count("failures").over(before))
    return usual.filter((F.col("n") >= min_days) & (F.col("failures") > factor * F.col("usual"))).select(
        "site_id", "day", "failures", "usual", F.col("most.metric").alias("metric"), (F.lit(0.0) - F.col("most.less")).alias("metric_failures")
    )


def cell_congestion(cells: DataFrame) -> DataFrame:
    """How much slower each cell is on busy days: those with more traffic than its median day.

    ``cells`` is the cell base.  Days without finite traffic or without
    throughput don't count, and cells whose days are all alike aren't returned.
    """
    used = cells.filter(is_finite("dl_gb") & is_finite("dl_bearer_mbps") & (F.col("dl_bearer_mbps") > 0))
    busy = F.col("dl_gb") > F.median("dl_gb").over(Window.partitionBy("node", "cell"))
    speed = F.col("dl_bearer_mbps")
    found = used.select("node", "cell", "band", speed, busy.alias("busy")).groupBy("node", "cell", "band").agg(
        F.count_if("busy").alias("busy_days"), F.count_if(~F.col("busy")).alias("quiet_days"),
        F.avg(F.when(F.col("busy"), speed)).alias("busy_mbps"), F.avg(F.when(~F.col("busy"), speed)).alias("quiet_mbps"),
    )
    drop = 100.0 * (F.col("quiet_mbps") - F.col("busy_mbps")) / F.col("quiet_mbps")
    return found.filter("busy_days > 0").withColumn("drop_pct", drop)


def site_directory(contribution: DataFrame, district_map: DataFrame) -> DataFrame:
    """One settled submarket, cluster, vendor and district per site, despite stale labels in the feed.

    A label is the one that the site carries on most days, the greatest of
    equals; null if it never has one.
    """
    labels = ["submarket", "cluster", "vendor"]
    # About one row per site and day is left for all that follows.
    days = contribution.groupBy("site_id", F.to_date("period_start").alias("day"), *labels).agg(F.count(F.lit(1)).alias("rows"))
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("label")) for c in labels]))
    carried = days.select("site_id", "day", pairs.alias("p")).groupBy("site_id", "p.kind", "p.label").agg(
        F.countDistinct("day").alias("days"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )

    def of(kind):
        return (F.col("kind") == kind) & F.col("label").isNotNull()

    settled = [F.max(F.when(of(c), F.struct("days", "label"))).getField("label").alias(c) for c in labels]
    sites = carried.groupBy("site_id").agg(
        *settled, F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"), F.count_if(of("cluster")).alias("cluster_count")
    )
    return attach_district(sites, district_map).select("site_id", *labels, "district", "first_day", "last_day", "cluster_count")


def feed_health(feeds: dict[str, DataFrame], as_of, days: int = 90) -> DataFrame:
    """Rows, repeated rows, distinct sites (or cells, markets) and nulls per feed and day.

    Covers the ``days`` days before ``as_of``; a day without rows has zeros.
    ``feeds`` maps names in ``FEEDS`` to their tables.
    """
    end = as_date(as_of)
    first = end - dt.timedelta(days=days)
    counts = ["row_count", "repeated_rows", "entity_count", "null_count"]
    spark = next(iter(feeds.values())).sparkSession
    day = F.date_add(F.lit(first), F.col("id").cast("int"))
    zeros = [F.lit(0).cast("long").alias(c) for c in counts]
    every_day = spark.range(days).select(F.explode(F.array(*map(F.lit, feeds))).alias("feed"), day.alias("day"), *zeros)
    found = [_daily_health(table, *FEEDS[name], first, end).select(F.lit(name).alias("feed"), "day_", *counts) for name, table in feeds.items()]
    return reduce(DataFrame.union, found, every_day).groupBy("feed", "day").agg(*[F.sum(c).alias(c) for c in counts])


def _daily_health(table: DataFrame, date: str, entity: list[str], first: dt.date, end: dt.date) -> DataFrame:
    kept = table.filter((F.col(date) >= F.lit(first)) & (F.col(date) < F.lit(end))).withColumn("day_", F.to_date(date))
    nulls = sum((F.col(c).isNull().cast("int") for c in table.columns), F.lit(0))
    # Dealt by day and entity, rows meet their repeats and their entity without another shuffle.
    different = kept.repartition("day_", *entity).groupBy("day_", *table.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_entity = different.withColumn("nulls", nulls * F.col("copies")).groupBy("day_", *entity).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("different"), F.sum("nulls").alias("nulls")
    )
    named = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in entity])
    return per_entity.groupBy("day_").agg(
        F.sum("rows").alias("row_count"), F.sum(F.col("rows") - F.col("different")).alias("repeated_rows"),
        F.count_if(named).alias("entity_count"), F.sum("nulls").alias("null_count"),
    )
