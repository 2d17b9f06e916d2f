"""Sites that fail in the same way, so that one remedy serves many."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualiscope.catalog import LEVEL_NATIONAL, SITE_CATALOG
from qualiscope.functions.numeric import clean_nonnegative
from qualiscope.functions.periods import at_level

# Metric codes in the order of a profile's shares.
CODES = sorted(SITE_CATALOG)


def failure_profiles(contribution: DataFrame) -> DataFrame:
    """Each failing site's ``total_failures`` and ``profile``: the share of each of ``CODES`` in them."""
    rows = contribution.filter(at_level("focus_level", LEVEL_NATIONAL) & F.col("metric").isin(CODES))
    failures = clean_nonnegative("extra_failures")
    per_metric = [F.sum(F.when(F.col("metric") == code, failures).otherwise(0.0)) for code in CODES]
    sites = rows.groupBy("site_id").agg(F.array(*per_metric).alias("failures"))
    total = F.aggregate("failures", F.lit(0.0), lambda done, f: done + f)
    return sites.withColumn("total_failures", total).filter("total_failures > 0").select(
        "site_id", "total_failures", F.transform("failures", lambda f: f / F.col("total_failures")).alias("profile")
    )


def _cluster(mixes: DataFrame, groups: int, runs: int) -> DataFrame:
    """``profile`` and ``cluster`` of the best of some k-means runs: most clusters in use, then least squared distance."""
    points = mixes.withColumn("point", array_to_vector("profile"))
    means = KMeans(k=groups, featuresCol="point", weightCol="sites", predictionCol="cluster", maxIter=200, tol=1e-6)
    models = [means.setSeed(seed).fit(points) for seed in range(1, runs + 1)]
    best = min(models, key=lambda m: (-sum(size > 0 for size in m.summary.clusterSizes), m.summary.trainingCost))
    return best.transform(points).select("profile", "cluster")


def problem_groups(profiles: DataFrame, groups: int = 6, runs: int = 5) -> DataFrame:
    """Divide sites into ``groups`` by their mix of failing metrics, each site with the same weight.

    ``profiles`` is the result of ``failure_profiles``, stored, as it is read
    many times.  Per site: ``group_id`` (from 1), ``main_metric`` (the metric
    with the greatest mean share in the group, the first code of equals) and
    ``distance`` from the group's mean profile.  With no more different
    profiles than groups, each profile is a group of its own.
    """
    # Sites with the same mix, such as those with a single failing metric, are one weighted point.
    mixes = profiles.groupBy("profile").agg(F.count(F.lit(1)).cast("double").alias("sites"))
    few = mixes.select("profile").limit(groups + 1).collect()
    if len(few) > groups:
        clusters = _cluster(mixes, groups, runs)
    else:
        numbered = [(number, row.profile) for number, row in enumerate(few)]
        clusters = profiles.sparkSession.createDataFrame(numbered, "cluster int, profile array<double>")
    placed = profiles.join(clusters, "profile")

    mean = F.array(*[F.avg(F.col("profile")[n]) for n in range(len(CODES))])
    means = placed.groupBy("cluster").agg(mean.alias("mean")).orderBy("cluster").collect()  # at most ``groups`` rows
    named = [(row.cluster, number, CODES[row.mean.index(max(row.mean))], row.mean) for number, row in enumerate(means, 1)]
    named = profiles.sparkSession.createDataFrame(named, "cluster int, group_id int, main_metric string, mean array<double>")
    apart = F.zip_with("profile", "mean", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(apart, F.lit(0.0), lambda done, d: done + d))
    return placed.join(F.broadcast(named), "cluster").select(
        "site_id", "total_failures", "group_id", "main_metric", distance.alias("distance")
    )
