"""Impact scorecard: market losses under exponential penalty curves.

Impact is recomputed from each row's value (the stored impact may be stale)
as a column expression.  Rankings aggregate per (market, metric) first and
then per market, so the per-metric breakdown and the totals come from one
shuffle of pre-aggregated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qualiscope.catalog import IMPACT_CURVES, RANKING_IMPACT_ORDER, SCORECARD_CATALOG
from qualiscope.functions.impact import impact
from qualiscope.functions.numeric import ratio_or_null, round_half_up
from qualiscope.functions.periods import as_date, grain, key_part
from qualiscope.functions.util import lookup_or_self


def between_days(scorecard: DataFrame, start=None, end=None, column: str = "day") -> DataFrame:
    cond = F.lit(True)
    if start:
        cond = cond & (F.col(column) >= F.lit(as_date(start)))
    if end:
        cond = cond & (F.col(column) <= F.lit(as_date(end)))
    return scorecard.filter(cond)


def scorecard_impact(scorecard: DataFrame) -> DataFrame:
    """Every row with its recomputed impact next to the stored one."""
    return scorecard.select(
        "day", "market", "metric", "value", F.col("impact").alias("stored_impact"),
        impact("metric", "value").alias("impact"),
    )


def _scored(scorecard: DataFrame, start=None, end=None, market=None, metric=None) -> DataFrame:
    rows = between_days(scorecard, start, end)
    if market:
        rows = rows.filter(F.col("market") == market)
    if metric:
        rows = rows.filter(F.col("metric") == metric)
    return rows.select("day", "market", "metric", "value", impact("metric", "value").alias("impact"))


RANKING_COLUMNS = [
    "rank", "market", "total_impact", *[IMPACT_CURVES[m].column for m in RANKING_IMPACT_ORDER],
    "avg_metrics", "record_count",
]


def market_impact_ranking(
    scorecard: DataFrame, start=None, end=None, market: str | None = None, metric: str | None = None, limit: int = 20
) -> DataFrame:
    """Markets by total lost points, with the loss per curve metric and mean values."""
    scored = _scored(scorecard, start, end, market, metric)
    per_metric = scored.groupBy("market", "metric").agg(
        F.sum("impact").alias("impact"),
        F.avg("value").alias("avg_value"),
        F.count(F.lit(1)).alias("rows"),
    )
    sums = {
        IMPACT_CURVES[m].column: round_half_up(
            F.coalesce(F.sum(F.when(F.col("metric") == m, F.col("impact"))), F.lit(0.0)), 2
        )
        for m in RANKING_IMPACT_ORDER
    }
    per_market = per_metric.groupBy("market").agg(
        F.sum("impact").alias("_total"),
        *[v.alias(k) for k, v in sums.items()],
        F.map_from_entries(F.collect_list(F.struct("metric", "avg_value"))).alias("avg_metrics"),
        F.sum("rows").cast("long").alias("record_count"),
    ).withColumn("total_impact", round_half_up(F.coalesce(F.col("_total"), F.lit(0.0)), 2))
    order = [F.col("total_impact").desc_nulls_last(), F.col("market").asc_nulls_first()]
    top = per_market.orderBy(*order).limit(int(limit))
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(*RANKING_COLUMNS)


def impact_report(
    scorecard: DataFrame, start=None, end=None, market: str | None = None, metric: str | None = None, limit: int = 20
) -> DataFrame:
    """The worst markets with every metric's mean and latest value and lost points.

    Markets are ranked as in ``market_impact_ranking``.  The latest value is
    the greatest one on the last day that has any.
    """
    ranked = market_impact_ranking(scorecard, start, end, market, metric, limit)
    ranked = ranked.select("rank", F.col("market").alias("_market"), "total_impact")
    per_day = _scored(scorecard, start, end, market, metric).groupBy("market", "metric", "day").agg(
        F.sum("value").alias("sum"), F.count("value").alias("n"), F.max("value").alias("value"),
        F.sum("impact").alias("impact"), F.count(F.lit(1)).alias("rows"),
    )
    per_metric = per_day.groupBy("market", "metric").agg(
        F.try_divide(F.sum("sum"), F.sum("n")).alias("avg_value"),
        round_half_up(F.coalesce(F.sum("impact"), F.lit(0.0)), 2).alias("metric_impact"),
        F.max(F.when(F.col("n") > 0, F.struct("day", "value"))).alias("latest"),
        F.sum("rows").alias("record_count"),
    )
    return per_metric.join(ranked, F.col("market").eqNullSafe(F.col("_market"))).select(
        "rank", "market", "total_impact", "metric", lookup_or_self(SCORECARD_CATALOG, "metric").alias("label"), "avg_value",
        "metric_impact", F.col("latest.day").alias("latest_day"), F.col("latest.value").alias("latest_value"), "record_count",
    )


def refreshed_scorecard(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """The stored scorecard with every day, market and metric that ``fresh`` has replaced or added.

    ``fresh`` has one row per day, market and metric.  ``status`` tells what
    became of a row: 'updated', 'new' or 'kept'.  Impacts are computed anew.
    """
    keys = ["day", "market", "metric"]
    known = stored.select(*keys).distinct().withColumn("known", F.lit(True))
    status = F.when(F.col("known"), F.lit("updated")).otherwise(F.lit("new"))
    taken = fresh.join(known, keys, "left").withColumn("status", status)
    kept = stored.join(fresh.select(*keys), keys, "left_anti").withColumn("status", F.lit("kept"))
    columns = [*keys, "num", "den", "value", impact("metric", "value").alias("impact"), "status"]
    return taken.select(*columns).unionByName(kept.select(*columns))


def market_detail(scorecard: DataFrame, market: str | None = None, start=None, end=None) -> DataFrame:
    """Per market, day and metric: the day's value, its impact and the day's total impact."""
    scored = _scored(scorecard, start, end, market)
    per_metric = scored.groupBy("market", "day", "metric").agg(
        F.max("value").alias("value"), F.sum("impact").alias("_metric_total")
    )
    day_total = Window.partitionBy("market", "day")
    return per_metric.select(
        "market", "day", "metric", "value",
        impact("metric", "value").alias("impact"),
        lookup_or_self(SCORECARD_CATALOG, "metric").alias("label"),
        F.coalesce(F.sum("_metric_total").over(day_total), F.lit(0.0)).alias("day_total_impact"),
    )


def metric_trend(scorecard: DataFrame, metric: str | None = None, start=None, end=None) -> DataFrame:
    scored = _scored(scorecard, start, end, metric=metric)
    return scored.groupBy("metric", "day").agg(
        round_half_up(F.avg("value"), 4).alias("avg_value"),
        round_half_up(F.avg("impact"), 4).alias("avg_impact"),
        F.count(F.lit(1)).alias("sample_count"),
    ).withColumn("label", lookup_or_self(SCORECARD_CATALOG, "metric"))


def impact_summary(scorecard: DataFrame, start=None, end=None) -> DataFrame:
    scored = _scored(scorecard, start, end)
    per_pair = scored.groupBy("market", "metric").agg(
        F.sum("impact").alias("impact"), F.count(F.lit(1)).alias("rows")
    )
    per_metric = per_pair.groupBy("metric").agg(F.sum("impact").alias("impact"))
    metric_map = per_metric.agg(
        F.map_from_entries(
            F.collect_list(F.struct("metric", round_half_up(F.coalesce("impact", F.lit(0.0)), 2).alias("v")))
        ).alias("metric_impacts")
    )
    totals = per_pair.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_records"),
        # Distinct markets, a null market counting as one more value.
        (F.countDistinct("market") + F.coalesce(F.max(F.col("market").isNull().cast("int")), F.lit(0))).alias(
            "total_markets"
        ),
        F.sum("impact").alias("_total"),
    )
    return totals.crossJoin(metric_map).select(
        "total_records",
        F.coalesce(F.col("total_markets"), F.lit(0)).cast("long").alias("total_markets"),
        round_half_up(F.coalesce("_total", F.lit(0.0)), 2).alias("total_impact"),
        F.when(F.col("total_records") == 0, F.lit(0.0))
        .otherwise(round_half_up(F.coalesce("_total", F.lit(0.0)) / F.col("total_records"), 4))
        .alias("avg_impact_per_record"),
        "metric_impacts",
    )


def worst_markets(scorecard: DataFrame, start=None, end=None, k: int = 5) -> DataFrame:
    scored = _scored(scorecard, start, end)
    per_market = scored.groupBy("market").agg(F.coalesce(F.sum("impact"), F.lit(0.0)).alias("_sum"))
    order = [F.col("_sum").desc(), F.col("market").asc_nulls_first()]
    top = per_market.orderBy(*order).limit(int(k))
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", "market", round_half_up("_sum", 2).alias("impact")
    )


def scorecard_profile(scorecard: DataFrame) -> DataFrame:
    """Markets, metrics and labels, day range, row count and mean stored impact per metric."""
    per_metric = scorecard.groupBy("metric").agg(
        F.avg("impact").alias("avg_stored"), F.count(F.lit(1)).alias("rows"),
        F.min("day").alias("min_day"), F.max("day").alias("max_day"),
    )
    markets = (
        scorecard.select("market").filter(F.col("market").isNotNull()).distinct()
        .agg(F.sort_array(F.collect_list("market")).alias("markets"))
    )
    metrics = per_metric.agg(
        F.sort_array(F.collect_list("metric")).alias("metrics"),
        F.min("min_day").alias("min_day"),
        F.max("max_day").alias("max_day"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("row_count"),
        F.map_from_entries(F.collect_list(F.struct("metric", "avg_stored"))).alias("avg_stored_impact"),
    )
    labels = F.transform("metrics", lambda m: lookup_or_self(SCORECARD_CATALOG, m))
    return markets.crossJoin(metrics).select(
        "markets", "metrics", labels.alias("labels"), "min_day", "max_day", "row_count", "avg_stored_impact"
    )


def named_metric_facts(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Facts with their metric name; facts without a dimension row drop out."""
    return facts.join(dim, ["metric_key"], "inner").select(*facts.columns, dim["metric"])


def metric_rollup(facts: DataFrame, dim: DataFrame, as_of=dt.date(2025, 4, 1), days: int = 90) -> DataFrame:
    """Daily market scorecard from the metric vault: summed num and den, ratio, impact."""
    since = as_date(as_of) - dt.timedelta(days=days)
    daily = facts.filter(
        (F.col("period_end") == F.col("period_start"))
        & (F.col("reporting_level") == 2)
        & (F.col("period_end") >= F.lit(since))
    )
    keys = [F.col("period_end").alias("day"), key_part("reporting_key", 2).alias("market")]
    return _rolled_up(daily, dim, keys)


def _rolled_up(facts: DataFrame, dim: DataFrame, keys: list) -> DataFrame:
    """Summed num and den of the scorecard metrics per ``keys`` and metric, their ratio and its impact."""
    named = named_metric_facts(facts, dim.filter(F.col("metric").isin(list(SCORECARD_CATALOG))))
    rolled = named.groupBy(*keys, "metric").agg(F.sum("num").alias("num"), F.sum("den").alias("den"))
    ratio = ratio_or_null(F.col("num"), F.col("den"))
    value = F.when(F.col("metric").contains("CQI"), ratio * 100.0).otherwise(ratio)
    return rolled.withColumn("value", value).withColumn("impact", impact("metric", "value"))


def with_total_impact(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``total_impact``, the sum of the given impact columns; a null one counts as 0."""
    return rows.withColumn("total_impact", sum((F.coalesce(F.col(c), F.lit(0.0)) for c in columns), F.lit(0.0)))


def impact_sheet(rollup: DataFrame) -> DataFrame:
    """Each market's lost points per day, one column per metric that has a penalty curve, with their total.

    ``metric_count`` tells how many of the columns have a value.  Metrics
    without a curve add nothing, but their markets have a row all the same.
    """
    metrics = dict(sorted((curve.column, metric) for metric, curve in IMPACT_CURVES.items()))
    sheet = rollup.groupBy("day", "market").agg(
        *[F.max(F.when(F.col("metric") == metric, F.col("impact"))).alias(c) for c, metric in metrics.items()]
    )
    present = sum((F.col(c).isNotNull().cast("int") for c in metrics), F.lit(0))
    return with_total_impact(sheet, list(metrics)).withColumn("metric_count", present)


def scorecard_history(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """The scorecard of every period grain and reporting level, from nation to submarket.

    Daily, weekly and monthly (open-ended) periods and the levels stay apart;
    periods of any other length drop out.
    """
    level = F.col("reporting_level")
    kind = grain("period_start", "period_end")
    area = (
        F.when(level == 3, key_part("reporting_key", 3))
        .when(level == 2, key_part("reporting_key", 2))
        .otherwise(key_part("reporting_key", 1))
    )
    rows = facts.filter(level.between(0, 3) & (kind != "other")).withColumn(
        "grain", F.when(kind == "open", F.lit("monthly")).otherwise(kind)
    )
    return _rolled_up(rows, dim, ["reporting_level", "grain", "period_start", area.alias("area")])


def market_change_drivers(scorecard: DataFrame, as_of=dt.date(2025, 4, 1), days: int = 30) -> DataFrame:
    """How each market's lost points changed against the window before, and the metric that rose most.

    Compares mean impacts over the ``days`` days before ``as_of`` with those
    over as many days before them; metrics seen in only one window don't count.
    """
    end = as_date(as_of)
    split = end - dt.timedelta(days=days)
    recent = F.col("day") >= F.lit(split)
    per_metric = (
        _scored(scorecard, split - dt.timedelta(days=days), end - dt.timedelta(days=1))
        .groupBy("market", "metric")
        .agg(F.avg(F.when(~recent, F.col("impact"))).alias("before"), F.avg(F.when(recent, F.col("impact"))).alias("recent"))
        .filter(F.col("before").isNotNull() & F.col("recent").isNotNull())
    )
    fall = (F.col("before") - F.col("recent")).alias("fall")
    per_market = per_metric.groupBy("market").agg(
        F.sum("before").alias("impact_before"),
        F.sum("recent").alias("impact_recent"),
        F.min(F.struct(fall, "metric")).alias("_driver"),
    ).withColumn("change", F.col("impact_recent") - F.col("impact_before"))
    # One row per market is left to number.
    order = Window.orderBy(F.col("change").desc(), F.col("market").asc_nulls_first())
    return per_market.select(
        F.row_number().over(order).alias("rank"), "market", "impact_before", "impact_recent", "change",
        F.col("_driver.metric").alias("driver"), (F.lit(0.0) - F.col("_driver.fall")).alias("driver_change"),
    )


def index_breaches(index_status: DataFrame) -> DataFrame:
    """Every unbroken run of days on which an index stayed below its yellow target.

    A day counts once however many rows it has, and a day without rows ends a
    run.  ``ongoing`` marks runs that last until the index's newest day.
    """
    series = ["reporting_level", "reporting_key", "metric"]
    below = (F.col("actual") < F.col("yellow")) & ~F.isnan("actual") & ~F.isnan("yellow")
    days = (
        index_status.filter(F.col("period_end") == F.col("period_start"))
        .groupBy(*series, F.col("period_start").alias("day"))
        .agg(F.max(F.when(below, (F.col("yellow") - F.col("actual")) * 100.0)).alias("gap"))
        .withColumn("newest", F.max("day").over(Window.partitionBy(*series)))
        .filter(F.col("gap").isNotNull())
    )
    # Within a run the day and its number grow together.
    number = F.row_number().over(Window.partitionBy(*series).orderBy("day"))
    return (
        days.withColumn("run", F.date_sub("day", number))
        .groupBy(*series, "run", "newest")
        .agg(
            F.min("day").alias("first_day"), F.max("day").alias("last_day"),
            F.count(F.lit(1)).alias("days"), F.max("gap").alias("worst_gap"),
        )
        .select(*series, "first_day", "last_day", "days", "worst_gap", (F.col("last_day") == F.col("newest")).alias("ongoing"))
    )


def index_status_series(index_status: DataFrame, as_of=dt.date(2025, 4, 1), days: int = 90) -> DataFrame:
    """Daily market-level overall index, its targets and traffic-light colour."""
    since = as_date(as_of) - dt.timedelta(days=days)
    rows = index_status.filter(
        (F.col("period_end") == F.col("period_start"))
        & (F.col("period_end") >= F.lit(since))
        & (F.col("reporting_level") == 2)
        & (F.col("metric") == "CQI2025")
    )
    colour = F.when(F.col("color") == "GREEN", F.lit("DARKGREEN"))
    for stored, shown in (("LIGHTGREEN", "LIGHTGREEN"), ("YELLOW", "YELLOW")):
        colour = colour.when(F.col("color") == stored, F.lit(shown))
    return rows.select(
        F.col("period_end").alias("day"),
        key_part("reporting_key", 2).alias("market"),
        (F.col("actual") * 100.0).alias("cqx"),
        (F.col("green") * 100.0).alias("green"),
        (F.col("yellow") * 100.0).alias("yellow"),
        colour.otherwise(F.lit("RED")).alias("color"),
    )
