"""Which quality problems occur at the same sites."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualiscope.catalog import SITE_CATALOG
from qualiscope.functions.numeric import is_finite
from qualiscope.operators.filters import filter_contribution


def metric_correlation(contribution: DataFrame) -> DataFrame:
    """Pearson correlation of the sites' mean failures for every two metrics of the catalog.

    Every site weighs the same.  Pairs without a site in common stay, with a
    null correlation, as do pairs in which one metric never varies.  A site
    becomes one row per pair, and these are added up before the shuffle.
    """
    means = (
        filter_contribution(contribution, level=0)
        .filter(is_finite("extra_failures"))
        .groupBy("site_id", "metric")
        .agg(F.avg("extra_failures").alias("mean"))
        .groupBy("site_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("metric", "mean"))).alias("means"))
    )
    pairs = [F.struct(F.lit(a).alias("metric_a"), F.lit(b).alias("metric_b")) for a, b in combinations(sorted(SITE_CATALOG), 2)]
    points = means.select("means", F.inline(F.array(*pairs))).select(
        "metric_a", "metric_b",
        F.try_element_at("means", F.col("metric_a")).alias("a"), F.try_element_at("means", F.col("metric_b")).alias("b"),
    )
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    spread = F.stddev_pop(F.when(both, F.col("a"))) * F.stddev_pop(F.when(both, F.col("b")))
    found = points.groupBy("metric_a", "metric_b").agg(
        F.count_if(both).alias("site_count"),
        F.try_divide(F.covar_pop("a", "b"), spread).alias("raw"),
        F.count("a").alias("_a"), F.count("b").alias("_b"),
    )
    # Rounding may carry a perfect correlation just past its bound.
    bounded = F.when(F.col("raw").isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("raw"))))
    return found.filter("_a > 0 and _b > 0").select("metric_a", "metric_b", "site_count", bounded.alias("correlation"))
