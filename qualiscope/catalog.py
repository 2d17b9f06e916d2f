"""Metric catalogs, penalty curves and fixed display values.

These values define what the dashboards compute: the site catalog decides
which contribution rows count, the scorecard catalog names the market
metrics, and the curves turn a metric value into lost index points.  They are
plain data so callers can pass their own catalogs to any operator.
"""

from __future__ import annotations

from dataclasses import dataclass

# Site-level metric catalog: metric code -> display label, in catalog order.
SITE_CATALOG: dict[str, str] = {
    "VOICE_CDR_RET_25": "V-CDR",
    "LTE_IQI_NS_ESO_25": "NS/ESO",
    "LTE_IQI_RSRP_25": "Quality RSRP",
    "LTE_IQI_QUALITY_25": "Quality RSRQ",
    "VOLTE_RAN_ACBACC_25_ALL": "V-ACC",
    "VOLTE_CDR_MOMT_ACC_25": "V-ACC-E2E",
    "ALLRAT_DACC_25": "D-ACC",
    "ALLRAT_DL_TPUT_25": "DLTPUT",
    "ALLRAT_UL_TPUT_25": "ULTPUT",
    "ALLRAT_DDR_25": "D-RET",
    "VOLTE_WIFI_CDR_25": "WIFI-RET",
}

# Market scorecard catalog: metric code -> display label.
SCORECARD_CATALOG: dict[str, str] = {
    "ALLRAT_DACC_25": "Data Accessibility",
    "ALLRAT_DDR_25": "Data Drop Rate",
    "ALLRAT_DL_TPUT_25": "DL Throughput",
    "ALLRAT_UL_TPUT_25": "UL Throughput",
    "LTE_IQI_NS_ESO_25": "NS/ESO",
    "LTE_IQI_QUALITY_25": "Quality",
    "VOICE_CDR_RET_25": "Voice CDR Retention",
    "VOLTE_CDR_MOMT_ACC_25": "VoLTE CDR Accessibility",
    "VOLTE_RAN_ACBACC_25_ALL": "VoLTE RAN Accessibility",
    "LTE_PS_DVOL_25": "LTE Data Volume",
    "NR_DATAVOL_F1U_25": "NR Data Volume",
}


@dataclass(frozen=True)
class Curve:
    """Exponential penalty curve for one scorecard metric.

    ``rising`` curves grow toward ``scale`` as the value grows:
    scale * (1 - exp(-k * x)).  Falling curves shrink as the value grows:
    scale * exp(-k * x).
    """

    column: str
    scale: float
    k: float
    rising: bool = True


# Penalty curves by metric code; the output column names the per-metric sum
# in market rankings.  Metrics without a curve score 0.
IMPACT_CURVES: dict[str, Curve] = {
    "LTE_IQI_NS_ESO_25": Curve("ns_eso_impact", 20.0, 16.961727679),
    "LTE_IQI_QUALITY_25": Curve("quality_impact", 10.0, 5.645451413),
    "VOLTE_CDR_MOMT_ACC_25": Curve("vcdr_acc_impact", 10.0, 14.947954404),
    "VOICE_CDR_RET_25": Curve("voice_drop_impact", 20.0, 44.673178216),
    "VOLTE_RAN_ACBACC_25_ALL": Curve("vran_acc_impact", 10.0, 41.884613262),
    "ALLRAT_UL_TPUT_25": Curve("ul_tput_impact", 5.0, 0.002014335, rising=False),
}

# Column order of the per-metric impact sums in the market ranking.
RANKING_IMPACT_ORDER = [
    "LTE_IQI_NS_ESO_25",
    "LTE_IQI_QUALITY_25",
    "ALLRAT_UL_TPUT_25",
    "VOLTE_CDR_MOMT_ACC_25",
    "VOICE_CDR_RET_25",
    "VOLTE_RAN_ACBACC_25_ALL",
]

# Overall target series; every other series is a per-metric one.
OVERALL_SERIES = ("CQI2025", "CQG2025")

# Severity cuts on an offender's share of total damage, in percent:
# CRITICAL, HIGH and MEDIUM from each cut upward, LOW below the last.
SEVERITY_CUTS = (5.0, 2.5, 0.5)

# Focus levels of the contribution feed and their display names.
LEVEL_NATIONAL = 0
LEVEL_SUBMARKET = 3
LEVEL_NAMES = {0: "National", 3: "Submarket"}

# Index-status colours: stored colour -> traffic-light colour; anything else
# (other case, unknown or missing) shows as RED.
STATUS_COLOURS = {"GREEN": "DARKGREEN", "LIGHTGREEN": "LIGHTGREEN", "YELLOW": "YELLOW"}

# Band filter expansion: choosing 'Band 77' also selects these C-band splits.
BAND_77_ALIASES = ("CBand", "DOD")

# Export sort labels by ranking criteria.
SORT_LABELS = {
    "contribution": "Contribution (Worst First)",
    "failures": "Total Failures (Highest First)",
}
