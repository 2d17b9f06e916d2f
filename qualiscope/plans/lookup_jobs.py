"""Lookup and filter-option jobs over a data folder: each takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualiscope.catalog import SCORECARD_CATALOG, SITE_CATALOG
from qualiscope.operators import lookups as lk
from qualiscope.plans.report import report_sections
from qualiscope.sources.sinks import stored_copy
from qualiscope.sources.tables import Tables


def district_lookup_table(spark: SparkSession, root: str) -> DataFrame:
    """The site-to-district lookup built straight from the district file lines."""
    return lk.district_lookup(Tables(spark, root).district_map)


def district_list(spark: SparkSession, root: str) -> DataFrame:
    """Districts offered for each submarket that has a district file."""
    return lk.district_list(Tables(spark, root).district_map)


def cluster_map_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each submarket's mapped clusters, with overall counts of submarkets and mappings."""
    return lk.cluster_map_summary(Tables(spark, root).cluster_map)


def cluster_options(spark: SparkSession, root: str) -> DataFrame:
    """Cluster options, from the feed's observed (submarket, cluster) pairs stored once.

    The options read the observed values three times (submarkets twice,
    clusters once), so the small pair table is taken from the feed first.
    """
    t = Tables(spark, root)
    observed = stored_copy(lk.observed_dimensions(t.contribution), "observed_dimensions")
    return lk.cluster_options(observed, t.cluster_map)


def unmapped_submarkets(spark: SparkSession, root: str) -> DataFrame:
    """Observed submarkets with no cluster mapping, as a coverage check."""
    t = Tables(spark, root)
    return lk.unmapped_submarkets(t.contribution, t.cluster_map)


def dimension_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct submarkets and clusters of the feed, as (dimension, value) rows."""
    return lk.dimension_values(Tables(spark, root).contribution)


def site_districts(spark: SparkSession, root: str) -> DataFrame:
    """District of every observed site within its submarket, '-' when its file lacks it."""
    t = Tables(spark, root)
    return lk.site_districts(t.contribution, t.district_map).select("site_id", "submarket", "district", "has_map")


def sites_in_districts(
    spark: SparkSession,
    root: str,
    submarket: str = "Calder Harbor Metro",
    districts: tuple[str, ...] = ("Airport", "Eastfield", "Old Town", "Uptown", "Vila Açoreira", "Westpark"),
    strict: bool = False,
) -> DataFrame:
    """Rows of the sites in the chosen districts of a submarket; every row if none match, unless strict."""
    t = Tables(spark, root)
    return lk.sites_in_districts(t.contribution, t.district_map, submarket, list(districts), strict)


def catalog_table(spark: SparkSession) -> DataFrame:
    """Both metric catalogs as (catalog, metric, label) rows."""
    rows = [("site", code, label) for code, label in SITE_CATALOG.items()]
    rows += [("scorecard", code, label) for code, label in SCORECARD_CATALOG.items()]
    return spark.createDataFrame(rows, "catalog string, metric string, label string")


def filter_options(contribution: DataFrame, cluster_map: DataFrame, district_map: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Every filter choice the dashboards offer, as one sectioned result.

    The options only depend on the distinct submarket and cluster values of
    the feed, so those pairs are taken from the feed once and stored.
    """
    spark = contribution.sparkSession
    observed = stored_copy(lk.observed_dimensions(contribution), "observed_dimensions")
    markets = scorecard.select("market").filter(F.col("market").isNotNull()).distinct()
    return report_sections(
        {
            "dimension_values": lk.dimension_values(observed),
            "cluster_map": lk.cluster_map_summary(cluster_map),
            "cluster_options": lk.cluster_options(observed, cluster_map),
            "unmapped_submarkets": lk.unmapped_submarkets(observed, cluster_map),
            "districts": lk.district_list(district_map),
            "scorecard_markets": markets,
            "metric_catalogs": catalog_table(spark),
        }
    )


def dashboard_filters(spark: SparkSession, root: str) -> DataFrame:
    """Every filter option the dashboards offer, as one sectioned result."""
    t = Tables(spark, root)
    return filter_options(t.contribution, t.cluster_map, t.district_map, t.scorecard)



def cluster_lookup_table(spark: SparkSession, root: str) -> DataFrame:
    """The cluster lookup built straight from the mapping table."""
    return lk.cluster_lookup(Tables(spark, root).cluster_map)
