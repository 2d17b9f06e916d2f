"""District and cluster lookups, and the dimension lists built from them.

The lookups are small hand-kept files, but every operator here is still a
DataFrame job: nothing is collected to the driver, and fail-open behaviour
(a filter that matches nothing keeps everything) is decided by a one-row
aggregate joined back, not by a driver-side count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualiscope.functions.util import strip_space


def district_lookup(district_map: DataFrame) -> DataFrame:
    """One row per (submarket, trimmed site_id) with its district.

    Lines without a district are skipped, ids and districts are trimmed of
    surrounding white space (an empty district stays ''), and when a site is
    listed on several lines the last line wins.
    """
    return (
        district_map.filter(F.col("district").isNotNull())
        .select(
            "submarket",
            strip_space("site_id").alias("site_id"),
            strip_space("district").alias("district"),
            "line",
        )
        .groupBy("submarket", "site_id")
        .agg(F.max_by("district", "line").alias("district"))
    )


def mapped_submarkets(district_map: DataFrame) -> DataFrame:
    """Submarkets that have a district file, whatever its lines hold."""
    return district_map.select("submarket").distinct()


def district_list(district_map: DataFrame, submarket: str | None = None) -> DataFrame:
    """Distinct districts offered for each submarket ('' included)."""
    lookup = district_lookup(district_map)
    if submarket is not None:
        lookup = lookup.filter(F.col("submarket") == submarket)
    return lookup.select("submarket", "district").distinct()


def site_districts(contribution: DataFrame, district_map: DataFrame) -> DataFrame:
    """District of every observed (site_id, submarket).

    '-' when the submarket has a file that lacks the site; null when the
    submarket has no file at all.
    """
    sites = contribution.filter(F.col("submarket").isNotNull()).select("site_id", "submarket").distinct()
    return attach_district(sites, district_map)


def attach_district(rows: DataFrame, district_map: DataFrame) -> DataFrame:
    """Add district and has_map to rows keyed by (site_id, submarket).

    ``rows`` is used once, so a ranking is not computed a second time to cut
    the district lines to its sites.
    """
    lookup = district_lookup(district_map)
    files = mapped_submarkets(district_map).withColumn("has_map", F.lit(True))
    return (
        rows.join(lookup, ["submarket", "site_id"], "left")
        .join(files, ["submarket"], "left")
        .withColumn("has_map", F.coalesce(F.col("has_map"), F.lit(False)))
        .withColumn("district", F.when(F.col("has_map"), F.coalesce(F.col("district"), F.lit("-"))))
    )


def sites_in_districts(
    contribution: DataFrame,
    district_map: DataFrame,
    submarket: str | None,
    districts: list[str] | None,
    strict: bool = False,
) -> DataFrame:
    """Rows of sites in the chosen districts of a submarket.

    When no district is chosen, or the choice matches no site of the
    submarket's file, every row is kept (none if ``strict``).
    """
    chosen = [d.strip() for d in (districts or []) if d is not None]
    if not submarket or not chosen:
        return contribution.limit(0) if strict else contribution
    spark = contribution.sparkSession
    choice = spark.createDataFrame([(submarket, d) for d in dict.fromkeys(chosen)], "submarket string, district string")
    return sites_in_district_choice(contribution, district_map, choice, strict)


def sites_in_district_choice(
    contribution: DataFrame, district_map: DataFrame, choice: DataFrame, strict: bool = False
) -> DataFrame:
    """Rows of sites whose district is chosen in ``choice`` (submarket, district).

    The same filter with the choice given as a DataFrame, so a choice derived
    from data never passes through the driver.  Sites are matched within the
    chosen submarkets' district files; an empty match keeps every row unless
    ``strict``.
    """
    sites = (
        district_lookup(district_map)
        .join(choice.select("submarket", strip_space("district").alias("district")).distinct(), ["submarket", "district"])
        .select("site_id")
        .distinct()
        .withColumn("_chosen", F.lit(True))
    )
    # One row: how many sites the choice matched.  It has a fixed size of one
    # row, so broadcasting it is always safe.
    matched = sites.agg(F.count(F.lit(1)).alias("_matched"))
    joined = contribution.join(sites, ["site_id"], "left").crossJoin(F.broadcast(matched))
    keep = F.coalesce(F.col("_chosen"), F.lit(False))
    if not strict:
        keep = keep | (F.col("_matched") == 0)
    return joined.filter(keep).select(*contribution.columns)


def cluster_lookup(cluster_map: DataFrame) -> DataFrame:
    """Trimmed (submarket, cluster) lines with both fields present; repeats kept."""
    trimmed = cluster_map.select(
        strip_space("submarket").alias("submarket"), strip_space("cluster").alias("cluster")
    )
    return trimmed.filter(
        F.col("submarket").isNotNull() & (F.col("submarket") != "") & F.col("cluster").isNotNull() & (F.col("cluster") != "")
    )


def cluster_map_summary(cluster_map: DataFrame) -> DataFrame:
    """Each submarket's sorted clusters, with overall submarket and mapping counts."""
    lookup = cluster_lookup(cluster_map)
    per = lookup.groupBy("submarket").agg(
        F.sort_array(F.collect_list("cluster")).alias("clusters"),
        F.count(F.lit(1)).alias("cluster_count"),
    )
    totals = per.agg(
        F.count(F.lit(1)).alias("total_submarkets"), F.sum("cluster_count").cast("long").alias("total_mappings")
    )
    return per.crossJoin(F.broadcast(totals))


def observed_values(contribution: DataFrame, column: str) -> DataFrame:
    return contribution.select(column).filter(F.col(column).isNotNull()).distinct()


def observed_dimensions(contribution: DataFrame) -> DataFrame:
    """Distinct (submarket, cluster) pairs of the feed.

    Every observed list the filter options need (submarkets, clusters)
    derives from these pairs, a table far smaller than the feed; jobs that
    read it several times store it once (the optimizer would otherwise turn
    each use back into its own pass over the feed).
    """
    return contribution.select("submarket", "cluster").distinct()


def cluster_options(contribution: DataFrame, cluster_map: DataFrame) -> DataFrame:
    """Clusters offered per observed submarket.

    Mapped submarkets offer their distinct mapped clusters; the others offer
    every observed cluster.
    """
    pairs = observed_dimensions(contribution)
    submarkets = observed_values(pairs, "submarket")
    mapped = cluster_lookup(cluster_map).select("submarket", "cluster").distinct()
    mapped_subs = mapped.select("submarket").distinct()
    with_map = submarkets.join(mapped, ["submarket"], "inner").withColumn("mapped", F.lit(True))
    # Unmapped submarkets x observed clusters: both sides are distinct
    # dimension values, so the product is the size of the answer itself.
    without_map = (
        submarkets.join(mapped_subs, ["submarket"], "left_anti")
        .crossJoin(observed_values(pairs, "cluster"))
        .withColumn("mapped", F.lit(False))
    )
    return with_map.unionByName(without_map)


def unmapped_submarkets(contribution: DataFrame, cluster_map: DataFrame) -> DataFrame:
    """Observed submarkets missing from the cluster mapping.

    With an empty mapping nothing is checked and nothing is returned.
    """
    lookup = cluster_lookup(cluster_map)
    mapped = lookup.select("submarket").distinct()
    has_map = lookup.agg(F.count(F.lit(1)).alias("_mappings"))
    return (
        observed_values(contribution, "submarket")
        .join(mapped, ["submarket"], "left_anti")
        .crossJoin(F.broadcast(has_map))
        .filter(F.col("_mappings") > 0)
        .select("submarket")
    )


def dimension_values(contribution: DataFrame, columns=("submarket", "cluster")) -> DataFrame:
    """Distinct non-null values of each dimension column, as (dimension, value)."""
    stacked = contribution.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value")) for c in columns])).alias("d")
    ).select("d.dimension", "d.value")
    return stacked.filter(F.col("value").isNotNull()).distinct()
