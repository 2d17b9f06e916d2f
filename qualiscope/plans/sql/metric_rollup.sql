-- Daily market scorecard rolled up from the metric vault (as of 2025-04-01, 90 days).
WITH rolled AS (
    SELECT f.period_end AS day, coalesce(split_part(f.reporting_key, ',', 2), '') AS market, d.metric,
           sum(f.num) AS num, sum(f.den) AS den
    FROM metric_facts f JOIN metric_dim d ON d.metric_key = f.metric_key
    WHERE f.period_end = f.period_start AND f.reporting_level = 2 AND f.period_end >= DATE '2025-01-01'
      AND d.metric IN ('ALLRAT_DACC_25', 'ALLRAT_DDR_25', 'ALLRAT_DL_TPUT_25', 'ALLRAT_UL_TPUT_25', 'LTE_IQI_NS_ESO_25', 'LTE_IQI_QUALITY_25', 'VOICE_CDR_RET_25', 'VOLTE_CDR_MOMT_ACC_25', 'VOLTE_RAN_ACBACC_25_ALL', 'LTE_PS_DVOL_25', 'NR_DATAVOL_F1U_25')
    GROUP BY ALL
),
valued AS (
    SELECT *, CASE WHEN den IS NULL OR den = 0 THEN NULL
                   WHEN contains(metric, 'CQI') THEN num / den * 100.0 ELSE num / den END AS value
    FROM rolled
)
SELECT day, market, metric, num, den, value, (CASE WHEN value IS NULL THEN NULL WHEN isfinite((CASE WHEN metric = 'LTE_IQI_NS_ESO_25' THEN 20.0 * (1.0 - exp(-16.961727679 * value)) WHEN metric = 'LTE_IQI_QUALITY_25' THEN 10.0 * (1.0 - exp(-5.645451413 * value)) WHEN metric = 'VOLTE_CDR_MOMT_ACC_25' THEN 10.0 * (1.0 - exp(-14.947954404 * value)) WHEN metric = 'VOICE_CDR_RET_25' THEN 20.0 * (1.0 - exp(-44.673178216 * value)) WHEN metric = 'VOLTE_RAN_ACBACC_25_ALL' THEN 10.0 * (1.0 - exp(-41.884613262 * value)) WHEN metric = 'ALLRAT_UL_TPUT_25' THEN 5.0 * exp(-0.002014335 * value) ELSE 0.0 END)) THEN (CASE WHEN metric = 'LTE_IQI_NS_ESO_25' THEN 20.0 * (1.0 - exp(-16.961727679 * value)) WHEN metric = 'LTE_IQI_QUALITY_25' THEN 10.0 * (1.0 - exp(-5.645451413 * value)) WHEN metric = 'VOLTE_CDR_MOMT_ACC_25' THEN 10.0 * (1.0 - exp(-14.947954404 * value)) WHEN metric = 'VOICE_CDR_RET_25' THEN 20.0 * (1.0 - exp(-44.673178216 * value)) WHEN metric = 'VOLTE_RAN_ACBACC_25_ALL' THEN 10.0 * (1.0 - exp(-41.884613262 * value)) WHEN metric = 'ALLRAT_UL_TPUT_25' THEN 5.0 * exp(-0.002014335 * value) ELSE 0.0 END) ELSE 0.0 END) AS impact FROM valued
