"""5G cell traffic: daily KPIs, the cell base, and the reports built on it.

Both counter tables are aggregated to (ts, node, cell) before they are
joined: joining first would multiply repeated counter rows.  The two
aggregates are hash-partitioned on the same keys, so the left join that
follows needs no further exchange.  Every report downstream starts from the
cell base and never passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualiscope.functions import radio
from qualiscope.functions.numeric import ratio_or_zero, round_half_up
from qualiscope.functions.periods import day_start
from qualiscope.operators.aggregates import keyed_totals
from qualiscope.sources.sinks import stored_copy
from qualiscope.sources.tables import COUNTER_PAIRS, DUAL_PAIRS

KEYS = ["ts", "node", "cell"]
# Pairs whose missing counters count as 0; the NSA and SA pairs skip them.
ZERO_FILLED_PAIRS = COUNTER_PAIRS[:6]
SKIP_NULL_PAIRS = COUNTER_PAIRS[6:]
THROUGHPUT_COLUMNS = [f"{p}_mbps" for p in COUNTER_PAIRS + DUAL_PAIRS]
KPI_COLUMNS = ["dl_gb", "ul_gb"] + [f"{p}_mbps" for p in COUNTER_PAIRS]


def scope_cells(counters: DataFrame, start=None, end=None, pattern: str = "%", node: str | None = None) -> DataFrame:
    """Whole-day ts range (both ends at 00:00:00), SQL LIKE on cell, optional node."""
    cond = F.lit(True)
    if start:
        cond = cond & (F.col("ts") >= day_start(start))
    if end:
        cond = cond & (F.col("ts") <= day_start(end))
    if pattern and pattern != "%":
        cond = cond & F.col("cell").like(pattern)
    if node:
        cond = cond & (F.col("node") == node)
    return counters.filter(cond)


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0.0))


def counter_sums(counters: DataFrame) -> DataFrame:
    """Additive partial state of the KPIs per (ts, node, cell).

    Sums of volumes and counter pairs, plus the non-null counts the NSA and
    SA ratios need.  Sums from separate deliveries of the same key can be
    added again, which is what incremental upkeep relies on.
    """
    aggs = [F.sum(_zero("dl_kbytes")).alias("dl_kbytes"), F.sum(_zero("ul_kbytes")).alias("ul_kbytes")]
    for p in ZERO_FILLED_PAIRS:
        aggs += [F.sum(_zero(f"{p}_kbits")).alias(f"{p}_kbits"), F.sum(_zero(f"{p}_secs")).alias(f"{p}_secs")]
    for p in SKIP_NULL_PAIRS:
        aggs += [
            F.sum(f"{p}_kbits").alias(f"{p}_kbits"),
            F.sum(f"{p}_secs").alias(f"{p}_secs"),
            F.count(f"{p}_kbits").alias(f"{p}_kbits_n"),
            F.count(f"{p}_secs").alias(f"{p}_secs_n"),
        ]
    return counters.groupBy(*KEYS).agg(*aggs)


def merge_counter_sums(sums: DataFrame) -> DataFrame:
    """Add up several partial-sum rows of the same key."""
    cols = [c for c in sums.columns if c not in KEYS]
    return sums.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in cols])


def kpis_from_sums(sums: DataFrame) -> DataFrame:
    """Volumes in GB and throughputs in Mbps, rounded half up to 4 places."""
    out = {
        "dl_gb": round_half_up(F.col("dl_kbytes") / 1e6, 4),
        "ul_gb": round_half_up(F.col("ul_kbytes") / 1e6, 4),
    }
    for p in COUNTER_PAIRS:
        ratio = round_half_up(ratio_or_zero(F.col(f"{p}_kbits") / 1000.0, F.col(f"{p}_secs")), 4)
        out[f"{p}_mbps"] = ratio
    for p in SKIP_NULL_PAIRS:
        present = (F.col(f"{p}_kbits_n") > 0) & (F.col(f"{p}_secs_n") > 0)
        out[f"{p}_mbps"] = F.when(present, out[f"{p}_mbps"])
    return sums.select(*KEYS, *[v.alias(k) for k, v in out.items()])


def cell_kpis(counters: DataFrame, start=None, end=None, pattern: str = "%", node: str | None = None) -> DataFrame:
    """Daily volume and throughput KPIs per (ts, node, cell), ratios of sums."""
    return kpis_from_sums(counter_sums(scope_cells(counters, start, end, pattern, node)))


def dual_kpis(dual: DataFrame, start=None, end=None, pattern: str = "%", node: str | None = None) -> DataFrame:
    """Daily dual-connectivity throughputs per (ts, node, cell)."""
    scoped = scope_cells(dual, start, end, pattern, node)
    aggs = []
    for p in DUAL_PAIRS:
        aggs += [F.sum(_zero(f"{p}_kbits")).alias(f"{p}_kbits"), F.sum(_zero(f"{p}_secs")).alias(f"{p}_secs")]
    sums = scoped.groupBy(*KEYS).agg(*aggs)
    return sums.select(
        *KEYS,
        *[
            round_half_up(ratio_or_zero(F.col(f"{p}_kbits") / 1000.0, F.col(f"{p}_secs")), 4).alias(f"{p}_mbps")
            for p in DUAL_PAIRS
        ],
    )


def with_radio_attributes(df: DataFrame, cell: str = "cell") -> DataFrame:
    return df.withColumns({"band": radio.band(cell), "face": radio.face(cell), "sector": radio.sector(cell)})


def cell_radio_attributes(counters: DataFrame) -> DataFrame:
    """Face, sector and band of every distinct cell name."""
    return with_radio_attributes(counters.select("cell").distinct()).select("cell", "face", "sector", "band")


BASE_COLUMNS = ["day", "node", "cell", *KPI_COLUMNS, "dl_dual_mbps", "dl_dual_covered_mbps", "band", "face", "sector"]


def cell_throughput(
    counters: DataFrame, dual: DataFrame, start=None, end=None, pattern: str = "%", node: str | None = None
) -> DataFrame:
    """The cell base: daily KPIs left-joined with dual KPIs, plus radio attributes.

    Missing throughputs become 0; volumes stay as computed.
    """
    kpis = cell_kpis(counters, start, end, pattern, node)
    duals = dual_kpis(dual, start, end, pattern, node)
    joined = kpis.join(duals, KEYS, "left")
    filled = joined.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in THROUGHPUT_COLUMNS})
    return with_radio_attributes(filled.withColumn("day", F.date_format("ts", "yyyy-MM-dd"))).select(*BASE_COLUMNS)


def select_bands(cells: DataFrame, bands: list[str] | None = None, sectors: list[str] | None = None) -> DataFrame:
    """Optional band and sector choice; a sector choice drops null sectors."""
    bands = radio.expand_bands(bands)
    if bands:
        cells = cells.filter(F.col("band").isin(bands))
    if sectors:
        cells = cells.filter(F.col("sector").isin(list(sectors)))
    return cells


def radio_facets(cells: DataFrame) -> DataFrame:
    """Sorted distinct bands and non-null sectors, offered as filter choices.

    One pass: each task keeps the small sets of values it has seen.
    """
    return cells.agg(
        F.sort_array(F.collect_set("band")).alias("bands"),
        F.sort_array(F.collect_set("sector")).alias("sectors"),
    )


def throughput_summary(cells: DataFrame) -> DataFrame:
    return cells.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.countDistinct("cell").alias("total_cells"),
        F.avg("dl_bearer_mbps").alias("avg_dl_tput"),
        F.avg("ul_bearer_mbps").alias("avg_ul_tput"),
    )


def throughput_trend(cells: DataFrame) -> DataFrame:
    """Plain daily means of bearer and cell throughput (zeros included), 2 places."""
    return cells.groupBy("day").agg(
        round_half_up(F.avg("dl_bearer_mbps"), 2).alias("dl_bearer"),
        round_half_up(F.avg("ul_bearer_mbps"), 2).alias("ul_bearer"),
        round_half_up(F.avg("dl_cell_mbps"), 2).alias("dl_cell"),
        round_half_up(F.avg("ul_cell_mbps"), 2).alias("ul_cell"),
    )


def dormant_cells(cells: DataFrame, max_zero_days: int = 5) -> DataFrame:
    """Days with zero DL bearer throughput per cell name, across its nodes."""
    return (
        cells.groupBy("cell")
        .agg(F.count_if(F.col("dl_bearer_mbps") == 0).alias("zero_days"))
        .withColumn("kept", F.col("zero_days") < max_zero_days)
    )


def slowest_cells(cells: DataFrame, top: int = 10, max_zero_days: int = 5) -> DataFrame:
    """Lowest mean DL bearer throughput per (cell, node, band), dormant cells left out.

    Zero-throughput days are counted in the same aggregate and summed per
    cell name over its few (node, band) groups, so the cell base is read
    once.
    """
    groups = cells.groupBy("cell", "node", "band").agg(
        F.avg("dl_bearer_mbps").alias("avg_dl_drb"),
        F.avg("ul_bearer_mbps").alias("avg_ul_drb"),
        F.avg("dl_cell_mbps").alias("avg_dl_cell"),
        F.count(F.lit(1)).alias("days_monitored"),
        F.count_if(F.col("dl_bearer_mbps") == 0).alias("_zero"),
    )
    counted = groups.withColumn("zero_days", F.sum("_zero").over(Window.partitionBy("cell")))
    order = [F.col("avg_dl_drb").asc_nulls_last(), F.col("cell"), F.col("node"), F.col("band")]
    top_rows = counted.filter(F.col("zero_days") < max_zero_days).orderBy(*order).limit(int(top))
    return top_rows.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", "cell", "node", "band", "avg_dl_drb", "avg_ul_drb", "avg_dl_cell", "days_monitored", "zero_days"
    )


def top_groups(rows: DataFrame, group: list[str], order_first: Column, top: int) -> DataFrame:
    """Rows of the ``top`` groups in (``order_first``, group keys) order, with the group's rank.

    Every row of a group carries the same ordering values, so a dense rank
    over them ranks groups.  Spark limits a rank filter inside each task
    before the single-partition exchange; a group's rows share a task (they
    were partitioned by the group for its statistics), so each task forwards
    only the rows of its own best ``top`` groups.
    """
    order = Window.orderBy(order_first, *[F.col(c).asc() for c in group])
    return rows.withColumn("rank", F.dense_rank().over(order)).filter(F.col("rank") <= int(top))


def band_imbalance(cells: DataFrame, top: int = 10) -> DataFrame:
    """Node sectors whose volume is most uneven across bands.

    Band volumes are summed per (node, face, sector, band) first; the
    sector statistics are then window aggregates over those few rows per
    sector, and the top sectors are picked without joining back.
    """
    scoped = cells.filter(F.col("face").isNotNull() & F.col("sector").isNotNull()).withColumn(
        "_vol", F.col("dl_gb") + F.col("ul_gb")
    )
    per_band = keyed_totals(
        scoped, ["node", "face", "sector", "band"], [("volume", "sum", "_vol")], smallest_labels=["cell"]
    )
    g = ["node", "face", "sector"]
    w = Window.partitionBy(*g)
    stats = per_band.select(
        "*",
        F.count(F.lit(1)).over(w).alias("band_count"),
        F.max("volume").over(w).alias("max_vol"),
        F.min("volume").over(w).alias("min_vol"),
        F.avg("volume").over(w).alias("avg_vol"),
        # Busiest band: greatest volume, then smallest band name.
        F.min_by(F.struct("band", "cell"), F.struct(F.negative("volume"), F.col("band"))).over(w).alias("_max"),
        # Quietest band: smallest volume, then smallest band name.
        F.min_by(F.struct("band", "cell"), F.struct(F.col("volume"), F.col("band"))).over(w).alias("_min"),
    ).filter(F.col("band_count") >= 2)
    stats = stats.withColumn("delta", F.col("max_vol") - F.col("min_vol"))
    ranked = top_groups(stats, g, F.col("delta").desc_nulls_last(), top)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "node", "face", "sector", "band", "cell", "volume", "band_count",
        "max_vol", "min_vol", "avg_vol", "delta",
        F.col("_max.band").alias("max_vol_band"), F.col("_max.cell").alias("max_vol_cell"),
        F.col("_min.band").alias("min_vol_band"), F.col("_min.cell").alias("min_vol_cell"),
    )


def _load_balance(members: DataFrame, group: list[str], count_name: str, top: int) -> DataFrame:
    """Share of each member's volume within its group, for the most uneven groups.

    Group statistics are window aggregates over the group's members, and the
    top groups are picked by rank, so the members are built once and no
    group is ever collected as a list.
    """
    w = Window.partitionBy(*group)
    stats = members.select(
        "*",
        F.count(F.lit(1)).over(w).alias(count_name),
        F.max("vol").over(w).alias("max_vol"),
        F.min("vol").over(w).alias("min_vol"),
        F.avg("vol").over(w).alias("avg_vol"),
        F.sum("vol").over(w).alias("total_vol"),
    ).filter(F.col(count_name) >= 2)
    stats = stats.withColumn("delta", F.col("max_vol") - F.col("min_vol"))
    ranked = top_groups(stats, group, F.col("delta").desc_nulls_last(), top)
    return ranked.withColumns(
        {
            "rank": F.col("rank").cast("int"),
            "percent_of_total": F.when(F.col("total_vol") <= 0, F.lit(0.0)).otherwise(
                F.lit(100.0) * F.col("vol") / F.col("total_vol")
            ),
            "equal_share": F.col("total_vol") / F.col(count_name),
        }
    ).withColumn("delta_from_equal", F.col("vol") - F.col("equal_share"))


def _member_volumes(cells: DataFrame, keys: list[str]) -> DataFrame:
    return (
        cells.groupBy(*keys)
        .agg(
            F.sum("dl_gb").alias("dl_vol"),
            F.sum("ul_gb").alias("ul_vol"),
            F.avg("dl_bearer_mbps").alias("avg_tput"),
        )
        .withColumn("vol", F.col("dl_vol") + F.col("ul_vol"))
    )


_BALANCE_TAIL = [
    "dl_vol", "ul_vol", "vol", "avg_tput", "percent_of_total", "equal_share", "delta_from_equal",
]


def node_load_balance(cells: DataFrame, top: int = 20) -> DataFrame:
    """Nodes whose volume is spread most unevenly over their (cell, band) rows."""
    members = _member_volumes(cells, ["node", "cell", "band"])
    out = _load_balance(members, ["node"], "cell_count", top)
    return out.select(
        "rank", "node", "cell", "band", *_BALANCE_TAIL, "cell_count", "max_vol", "min_vol", "avg_vol",
        "total_vol", "delta",
    )


def face_load_balance(cells: DataFrame, top: int = 20) -> DataFrame:
    """Faces and sectors whose volume is spread most unevenly over nodes and bands."""
    scoped = cells.filter(F.col("face").isNotNull() & F.col("sector").isNotNull())
    members = _member_volumes(scoped, ["face", "sector", "node", "cell", "band"])
    out = _load_balance(members, ["face", "sector"], "band_count", top)
    return out.select(
        "rank", "face", "sector", "node", "cell", "band", *_BALANCE_TAIL, "band_count", "max_vol", "min_vol",
        "avg_vol", "total_vol", "delta",
    )


def node_summary(cells: DataFrame, node: str | None = None) -> DataFrame:
    if node:
        cells = cells.filter(F.col("node") == node)
    return cells.groupBy("node").agg(
        F.countDistinct("cell").alias("total_cells"),
        (F.sum("dl_gb") + F.sum("ul_gb")).alias("total_volume"),
        F.avg("dl_bearer_mbps").alias("avg_dl_tput"),
        F.avg("ul_bearer_mbps").alias("avg_ul_tput"),
    )


def dense_grid(values: DataFrame, group: list[str], axis_a: str, axis_b: str, measures: dict[str, Column]) -> DataFrame:
    """Aggregate ``measures`` on (group, a, b) over the product of each group's observed axes.

    The grouped values hold the same axes as the input and are far fewer, so
    they are stored and read for both axes, and ``values`` is read once.  Each
    (group, b) carries its cells as a map by a.  Pairing it with the group's
    values of a then gives the finished grid, whose rows can be many more than
    the cells and are neither shuffled nor joined again.  ``axis_a`` should be
    the shorter axis, as it sets the size of the maps.
    Missing cells are left null for the caller to fill.
    """
    cells = values.groupBy(*group, axis_a, axis_b).agg(*[m.alias(k) for k, m in measures.items()])
    cells = stored_copy(cells, "grid_values")
    a = cells.select(*group, axis_a).distinct()
    # A null has its place on an axis, but its cells stay empty.
    placed = F.col(axis_a).isNotNull() & F.col(axis_b).isNotNull()
    by_a = F.map_from_entries(F.collect_list(F.when(placed, F.struct(axis_a, F.struct(*measures)))))
    # Dealt by group, the cells are in place both for this aggregate and for the join.
    dealt = cells.repartition(*group) if group else cells
    b = dealt.groupBy(*group, axis_b).agg(by_a.alias("_cells"))
    grid = b.join(a, group, "inner") if group else b.crossJoin(a)
    cell = F.try_element_at("_cells", F.col(axis_a))
    return grid.select(*group, axis_a, axis_b, *[cell[k].alias(k) for k in measures])


def node_traffic_matrix(cells: DataFrame, node: str | None = None) -> DataFrame:
    """Sector x band DL and UL volume per node, 0 where nothing flows."""
    if node:
        cells = cells.filter(F.col("node") == node)
    scoped = cells.filter(F.col("sector").isNotNull())
    grid = dense_grid(scoped, ["node"], "sector", "band", {"dl_vol": F.sum("dl_gb"), "ul_vol": F.sum("ul_gb")})
    return grid.select(
        "node", "sector", "band",
        F.coalesce("dl_vol", F.lit(0.0)).alias("dl_vol"), F.coalesce("ul_vol", F.lit(0.0)).alias("ul_vol"),
    )


def node_band_trends(cells: DataFrame, node: str | None = None) -> DataFrame:
    """Band x day mean DL and UL throughput per node, 0 where a band has no row."""
    if node:
        cells = cells.filter(F.col("node") == node)
    grid = dense_grid(
        cells, ["node"], "band", "day", {"dl_tput": F.avg("dl_bearer_mbps"), "ul_tput": F.avg("ul_bearer_mbps")}
    )
    return grid.select(
        "node", "band", "day",
        F.coalesce("dl_tput", F.lit(0.0)).alias("dl_tput"), F.coalesce("ul_tput", F.lit(0.0)).alias("ul_tput"),
    )
