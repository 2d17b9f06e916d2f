"""Forecast each cell's daily traffic from its level and its weekdays.

A cell's level is its mean volume, recent days weighing more.  A weekday's
forecast is the cell's own mean on that weekday, drawn towards its level times
the pattern that all cells together show.  The fewer such days a cell has, the
stronger the pull, so a new cell follows the common pattern.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualiscope.functions.numeric import is_finite
from qualiscope.functions.periods import as_date, day_start

# Days after which a day counts half as much, and the least it ever counts.
HALF_LIFE = 28
LEAST_WEIGHT = 2.0**-20
# How many days of its own a weekday needs to count as much as the common pattern.
PULL = 12.0
WEEKDAYS = range(7)


def daily_volumes(kpis: DataFrame, as_of) -> DataFrame:
    """Total traffic per cell and day before ``as_of``; rows whose total isn't finite drop out."""
    volume = (F.col("dl_gb") + F.col("ul_gb")).alias("volume_gb")
    rows = kpis.filter(F.col("ts") < day_start(as_of)).select("node", "cell", "ts", volume)
    return rows.filter(is_finite("volume_gb"))


def weekday_forecasts(volumes: DataFrame, until) -> DataFrame:
    """Per node and cell the forecast of each weekday (Monday first), from the days before ``until``."""
    age = F.datediff(F.lit(as_date(until)), F.col("ts"))
    weight = F.greatest(F.pow(F.lit(0.5), age / HALF_LIFE), F.lit(LEAST_WEIGHT))
    rows = volumes.filter(F.col("ts") < day_start(until)).select(
        "node", "cell", F.weekday("ts").alias("weekday"), weight.alias("days"), (weight * F.col("volume_gb")).alias("volume")
    )
    sums = {f"{c}{d}": F.sum(F.when(F.col("weekday") == d, F.col(c)).otherwise(0.0)) for c in ("days", "volume") for d in WEEKDAYS}
    cells = rows.groupBy("node", "cell").agg(*[s.alias(name) for name, s in sums.items()])
    level = _total("volume") / _total("days")
    # One row: what each weekday brought in all cells, against what their levels made expect.
    expected = {f"expected{d}": F.sum(level * F.col(f"days{d}")) for d in WEEKDAYS}
    common = cells.agg(*[e.alias(name) for name, e in expected.items()], *[F.sum(f"volume{d}").alias(f"brought{d}") for d in WEEKDAYS])
    forecasts = []
    for d in WEEKDAYS:
        pattern = F.coalesce(F.try_divide(F.col(f"brought{d}"), F.col(f"expected{d}")), F.lit(1.0))
        drawn = (F.col(f"volume{d}") + PULL * pattern * level) / (F.col(f"days{d}") + PULL)
        forecasts.append(F.when(is_finite(drawn), drawn).when(is_finite(level), level).otherwise(0.0))
    return cells.crossJoin(F.broadcast(common)).select("node", "cell", F.array(*forecasts).alias("forecasts"))


def _total(name: str) -> Column:
    return sum((F.col(f"{name}{d}") for d in WEEKDAYS), F.lit(0.0))


def cell_traffic_forecast(volumes: DataFrame, as_of, *, days: int = 7, test_days: int = 14) -> DataFrame:
    """Forecast the ``days`` days from ``as_of`` on, and test the method on the ``test_days`` before.

    ``volumes`` comes from ``daily_volumes``.  Rows of part ``backtest`` set the
    true volume of each tested day against what the days before the test
    predict; cells without such days are left out.  Rows of part ``forecast``
    have no true volume yet.
    """
    start = as_date(as_of) - dt.timedelta(days=test_days)
    predicted = F.get("forecasts", F.weekday("ts")).alias("predicted_gb")
    tested = volumes.filter(F.col("ts") >= day_start(start)).join(weekday_forecasts(volumes, start), ["node", "cell"])
    coming = F.array(*[day_start(as_date(as_of) + dt.timedelta(days=d)) for d in range(days)])
    ahead = weekday_forecasts(volumes, as_of).withColumn("ts", F.explode(coming))
    ahead = ahead.withColumn("volume_gb", F.lit(None).cast("double"))
    columns = ["node", "cell", "ts", "volume_gb", predicted]
    return (
        tested.select(F.lit("backtest").alias("part"), *columns)
        .union(ahead.select(F.lit("forecast").alias("part"), *columns))
        .select("part", "node", "cell", "ts", "volume_gb", "predicted_gb")
    )
