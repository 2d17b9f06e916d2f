"""Number the rows of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from qualiscope.llm.storage import stored


def number_rows(rows: DataFrame, group: str, order: list[str], name: str = "number") -> DataFrame:
    """Number each group's rows from 1 in the given order, nulls first.

    Rows are sorted in lots over all groups, and each lot's numbers go on from
    where the lot before it ends, so no task ever sorts a whole group.  The new
    column comes last; the columns ``lot`` and ``first`` must not exist yet.
    """
    lots = stored(rows.repartitionByRange(group, *order).withColumn("lot", F.spark_partition_id()), "numbering")
    earlier = Window.partitionBy(group).orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    starts = lots.groupBy(group, "lot").agg(F.count(F.lit(1)).alias("rows"))
    starts = starts.select(F.col(group).alias("of"), F.col("lot").alias("its"), F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy(group, "lot").orderBy(*order))
    numbered = lots.withColumn(name, place).join(starts, F.col(group).eqNullSafe(F.col("of")) & (F.col("lot") == F.col("its")))
    return numbered.select(*rows.columns, (F.col("first") + F.col(name)).alias(name))
