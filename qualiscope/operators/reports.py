"""Display forms of the offender list: compact labels and the CSV export rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualiscope.catalog import LEVEL_NAMES, SORT_LABELS
from qualiscope.functions import labels
from qualiscope.functions.numeric import round_half_up

EXPORT_COLUMNS = [
    "rank", "site_id", "district", "metric", "contribution", "total_contribution", "total_failures",
    "record_count", "cluster", "submarket", "focus_level", "focus_level_name", "earliest_period",
    "latest_period", "sorted_by", "filtered_districts",
]


def offender_report_labels(offenders: DataFrame) -> DataFrame:
    return offenders.select(
        "site_id",
        labels.failures_label("total_failures").alias("failures_label"),
        labels.failures_full("total_failures").alias("failures_full"),
        labels.contribution_label("avg_contribution").alias("contribution_label"),
        (F.col("avg_contribution") < 0).alias("is_negative"),
    )


def _fixed4(c) -> F.Column:
    return F.format_string("%.4f", round_half_up(c, 4))


def _district_text(offenders: DataFrame) -> F.Column:
    """The district, '-' when missing or empty (or when the rows carry no district at all)."""
    if "district" not in offenders.columns:
        return F.lit("-")
    return F.when(F.col("district").isNull() | (F.col("district") == ""), F.lit("-")).otherwise(F.col("district"))


def _shared_export_columns(offenders: DataFrame) -> dict[str, F.Column]:
    """Display values both export layouts write, by column name."""
    iso = "yyyy-MM-dd'T'HH:mm:ss"
    return {
        "rank": F.col("rank"),
        "site_id": F.col("site_id"),
        "district": _district_text(offenders),
        "metric": F.col("metric"),
        "contribution": _fixed4("avg_contribution"),
        "total_contribution": _fixed4(
            F.when(F.col("total_contribution") == 0, F.col("avg_contribution")).otherwise(F.col("total_contribution"))
        ),
        "total_failures": round_half_up("total_failures", 0).cast("long"),
        "record_count": F.greatest(F.col("record_count"), F.lit(1)).cast("long"),
        "cluster": F.coalesce("cluster", F.lit("")),
        "submarket": F.coalesce("submarket", F.lit("")),
        "earliest_period": F.date_format("earliest_period", iso),
        "latest_period": F.date_format("latest_period", iso),
    }


def offender_export_rows(
    offenders: DataFrame, criteria: str = "contribution", districts: list[str] | None = None
) -> DataFrame:
    """The export layout of ranked offender rows, in rank order."""
    shared = _shared_export_columns(offenders)
    extra = {
        "focus_level": F.col("focus_level").cast("int"),
        "focus_level_name": F.when(F.col("focus_level") == 0, F.lit(LEVEL_NAMES[0])).otherwise(F.lit(LEVEL_NAMES[3])),
        "sorted_by": F.lit(SORT_LABELS[criteria]),
        "filtered_districts": F.lit(";".join(districts or [])),
    }
    columns = {**shared, **extra}
    return offenders.orderBy("rank").select(*[columns[c].alias(c) for c in EXPORT_COLUMNS])


# Column order of the older export layout: vendor and aggregation type in place of the level.
VENDOR_EXPORT_COLUMNS = [
    "rank", "site_id", "district", "metric", "contribution", "total_contribution", "total_failures",
    "record_count", "vendor", "cluster", "submarket", "earliest_period", "latest_period", "aggregation_type",
    "sorted_by", "filtered_districts",
]


def vendor_export_rows(
    offenders: DataFrame, criteria: str = "contribution", districts: list[str] | None = None
) -> DataFrame:
    """The older export layout, for rankings that carry the vendor (the level-blind ranking).

    aggregation_type is 'All Metrics' when the rows rank sites over every
    metric (label 'All') and 'Single Metric' otherwise.
    """
    shared = _shared_export_columns(offenders)
    extra = {
        "vendor": F.coalesce("vendor", F.lit("")),
        "aggregation_type": F.when(F.col("metric") == "All", F.lit("All Metrics")).otherwise(F.lit("Single Metric")),
        "sorted_by": F.lit(SORT_LABELS[criteria]),
        "filtered_districts": F.lit(";".join(districts or [])),
    }
    columns = {**shared, **extra}
    return offenders.orderBy("rank").select(*[columns[c].alias(c) for c in VENDOR_EXPORT_COLUMNS])
