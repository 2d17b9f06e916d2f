-- Daily mean value and impact of each metric across markets.
WITH scored AS (SELECT day, market, metric, value, (CASE WHEN value IS NULL THEN NULL WHEN isfinite((CASE WHEN metric = 'LTE_IQI_NS_ESO_25' THEN 20.0 * (1.0 - exp(-16.961727679 * value)) WHEN metric = 'LTE_IQI_QUALITY_25' THEN 10.0 * (1.0 - exp(-5.645451413 * value)) WHEN metric = 'VOLTE_CDR_MOMT_ACC_25' THEN 10.0 * (1.0 - exp(-14.947954404 * value)) WHEN metric = 'VOICE_CDR_RET_25' THEN 20.0 * (1.0 - exp(-44.673178216 * value)) WHEN metric = 'VOLTE_RAN_ACBACC_25_ALL' THEN 10.0 * (1.0 - exp(-41.884613262 * value)) WHEN metric = 'ALLRAT_UL_TPUT_25' THEN 5.0 * exp(-0.002014335 * value) ELSE 0.0 END)) THEN (CASE WHEN metric = 'LTE_IQI_NS_ESO_25' THEN 20.0 * (1.0 - exp(-16.961727679 * value)) WHEN metric = 'LTE_IQI_QUALITY_25' THEN 10.0 * (1.0 - exp(-5.645451413 * value)) WHEN metric = 'VOLTE_CDR_MOMT_ACC_25' THEN 10.0 * (1.0 - exp(-14.947954404 * value)) WHEN metric = 'VOICE_CDR_RET_25' THEN 20.0 * (1.0 - exp(-44.673178216 * value)) WHEN metric = 'VOLTE_RAN_ACBACC_25_ALL' THEN 10.0 * (1.0 - exp(-41.884613262 * value)) WHEN metric = 'ALLRAT_UL_TPUT_25' THEN 5.0 * exp(-0.002014335 * value) ELSE 0.0 END) ELSE 0.0 END) AS impact FROM scorecard)
SELECT metric, day, (CASE WHEN isfinite(avg(value)) AND abs(avg(value)) * 10000.0 < 1e15 THEN floor((avg(value)) * 10000.0 + 0.5) / 10000.0 ELSE (avg(value)) END) AS avg_value, (CASE WHEN isfinite(avg(impact)) AND abs(avg(impact)) * 10000.0 < 1e15 THEN floor((avg(impact)) * 10000.0 + 0.5) / 10000.0 ELSE (avg(impact)) END) AS avg_impact, count(*) AS sample_count,
       CASE metric WHEN 'ALLRAT_DACC_25' THEN 'Data Accessibility' WHEN 'ALLRAT_DDR_25' THEN 'Data Drop Rate' WHEN 'ALLRAT_DL_TPUT_25' THEN 'DL Throughput' WHEN 'ALLRAT_UL_TPUT_25' THEN 'UL Throughput' WHEN 'LTE_IQI_NS_ESO_25' THEN 'NS/ESO' WHEN 'LTE_IQI_QUALITY_25' THEN 'Quality' WHEN 'VOICE_CDR_RET_25' THEN 'Voice CDR Retention' WHEN 'VOLTE_CDR_MOMT_ACC_25' THEN 'VoLTE CDR Accessibility' WHEN 'VOLTE_RAN_ACBACC_25_ALL' THEN 'VoLTE RAN Accessibility' WHEN 'LTE_PS_DVOL_25' THEN 'LTE Data Volume' WHEN 'NR_DATAVOL_F1U_25' THEN 'NR Data Volume' ELSE metric END AS label
FROM scored GROUP BY metric, day
