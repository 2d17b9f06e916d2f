"""Site drill-down: daily history per site and metric, and the views over it.

site_daily is computed for every site in one aggregate keyed by (site,
metric, day); grids, changes and top metrics are keyed by site as well, so a
batch of sites costs one job instead of one request per site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qualiscope.catalog import SITE_CATALOG
from qualiscope.functions.numeric import clean_nonnegative, clean_signed, round_half_up
from qualiscope.functions.util import lookup_or_self
from qualiscope.operators.aggregates import keyed_totals
from qualiscope.operators.cells import dense_grid
from qualiscope.operators.filters import filter_contribution, level_for


def site_daily(
    contribution: DataFrame,
    site: str | None = None,
    start=None,
    end=None,
    metric: str | None = None,
    submarket: str | None = None,
    catalog: dict[str, str] | None = None,
    level_aware: bool = True,
) -> DataFrame:
    """Average failures and contribution per site, metric and calendar day.

    ``submarket`` only picks the level (3 with one, else 0); it does not
    filter rows.  With ``level_aware=False`` rows of every focus level count
    together, no level column is added and the greatest vendor is kept, as
    in the older dashboard.
    """
    catalog = SITE_CATALOG if catalog is None else catalog
    level = level_for(submarket) if level_aware else None
    rows = filter_contribution(
        contribution, level=level, catalog=catalog, metric=metric, start=start, end=end, site=site
    )
    labels = ["cluster", "submarket"] + ([] if level_aware else ["vendor"])
    daily = keyed_totals(
        rows,
        ["site_id", "metric", F.to_date("period_start").alias("day")],
        [("avg_failures", "avg", "extra_failures"), ("avg_contribution", "avg", "idx_contr")],
        labels,
    )
    level_column = [F.lit(level).alias("focus_level")] if level_aware else ["vendor"]
    return daily.select(
        "site_id", "metric", "day",
        clean_nonnegative("avg_failures").alias("avg_failures"),
        clean_signed("avg_contribution").alias("avg_contribution"),
        "cluster", "submarket",
        *level_column,
        lookup_or_self(catalog, "metric").alias("metric_label"),
    )


def _active(df: DataFrame, active: list[str] | None, column: str = "metric_label") -> DataFrame:
    return df if active is None else df.filter(F.col(column).isin(list(active)))


def site_series_stats(daily: DataFrame, active: list[str] | None = None) -> DataFrame:
    """Mean and peak failures, points and metrics per site over the active labels.

    One aggregate per site; a site whose rows are all inactive gets zeros.
    Given ``active`` labels are all counted as shown, also those a site lacks.
    """
    on = F.lit(True) if active is None else F.col("metric_label").isin(list(active))
    failures = F.when(on, F.col("avg_failures"))
    stats = daily.groupBy("site_id").agg(
        F.avg(failures).alias("avg_failures"),
        F.max(failures).alias("peak_failures"),
        F.count_if(on).alias("point_count"),
        (F.countDistinct("metric_label") if active is None else F.lit(len(set(active)))).alias("metric_count"),
    )
    return stats.select(
        "site_id",
        F.coalesce("avg_failures", F.lit(0.0)).alias("avg_failures"),
        F.coalesce("peak_failures", F.lit(0.0)).alias("peak_failures"),
        F.col("point_count").cast("long").alias("point_count"),
        F.col("metric_count").cast("long").alias("metric_count"),
    )


def site_failure_grid(daily: DataFrame) -> DataFrame:
    """Label x day failures per site on the product of that site's observed axes, 0 in gaps."""
    grid = dense_grid(daily, ["site_id"], "metric_label", "day", {"failures": F.sum("avg_failures")})
    return grid.select("site_id", "metric_label", "day", F.coalesce("failures", F.lit(0.0)).alias("failures"))


def site_failure_change(grid: DataFrame) -> DataFrame:
    """Change against the previous day of the same site and label.

    The rows are dealt by series first: a grid comes in partitions sized for
    the fewer cells it was built from, and sorting those would take more memory.
    """
    w = Window.partitionBy("site_id", "metric_label").orderBy("day")
    prev = F.lag("failures").over(w)
    return (
        grid.repartition("site_id", "metric_label")
        .withColumn("_prev", prev)
        .withColumn("change", F.col("failures") - F.col("_prev"))
        .withColumn(
            "pct_change",
            F.when(F.col("_prev") == 0, F.lit(0.0)).otherwise(
                round_half_up(F.lit(100.0) * F.col("change") / F.col("_prev"), 1)
            ),
        )
        .withColumn(
            "direction",
            F.when(F.col("change") > 0, F.lit("up")).when(F.col("change") < 0, F.lit("down"))
            .when(F.col("change").isNotNull(), F.lit("flat")),
        )
        .select("site_id", "metric_label", "day", "failures", "change", "pct_change", "direction")
    )


def site_day_total(grid: DataFrame, active: list[str] | None = None) -> DataFrame:
    """Failures summed over the active labels for each site and grid day.

    A grid straight from ``site_failure_grid`` has each site's rows in one
    partition, so they are added up there without a shuffle.
    """
    is_active = F.lit(True) if active is None else F.col("metric_label").isin(list(active))
    return grid.groupBy("site_id", "day").agg(
        F.coalesce(F.sum(F.when(is_active, F.col("failures"))), F.lit(0.0)).alias("total_failures"),
        F.count_if(is_active).alias("metric_count"),
    )


def site_top_metrics(daily: DataFrame, k: int = 2) -> DataFrame:
    """Each site's k labels with the highest mean daily failures (observed days only)."""
    per_day = daily.groupBy("site_id", "metric_label", "day").agg(F.sum("avg_failures").alias("f"))
    means = per_day.groupBy("site_id", "metric_label").agg(F.avg("f").alias("mean_failures"))
    w = Window.partitionBy("site_id").orderBy(F.col("mean_failures").desc_nulls_last(), F.col("metric_label"))
    return (
        means.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= int(k))
        .select("site_id", "rank", "metric_label", "mean_failures")
    )


def top_offender_histories(daily: DataFrame, offenders: DataFrame) -> DataFrame:
    """Daily history of every ranked offender, carrying its rank."""
    ranks = offenders.select("site_id", "rank")
    return daily.join(ranks, ["site_id"], "inner").select(
        "rank", "site_id", "metric", "day", "avg_failures", "avg_contribution", "metric_label"
    )
