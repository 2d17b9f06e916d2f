-- Markets, metrics, labels, day range, rows and mean stored impact per metric.
WITH metrics AS (SELECT metric, avg(impact) AS a FROM scorecard GROUP BY metric)
SELECT (SELECT list_sort(list(DISTINCT market)) FROM scorecard WHERE market IS NOT NULL) AS markets,
       (SELECT list_sort(list(metric)) FROM metrics) AS metrics,
       (SELECT list(CASE metric WHEN 'ALLRAT_DACC_25' THEN 'Data Accessibility' WHEN 'ALLRAT_DDR_25' THEN 'Data Drop Rate' WHEN 'ALLRAT_DL_TPUT_25' THEN 'DL Throughput' WHEN 'ALLRAT_UL_TPUT_25' THEN 'UL Throughput' WHEN 'LTE_IQI_NS_ESO_25' THEN 'NS/ESO' WHEN 'LTE_IQI_QUALITY_25' THEN 'Quality' WHEN 'VOICE_CDR_RET_25' THEN 'Voice CDR Retention' WHEN 'VOLTE_CDR_MOMT_ACC_25' THEN 'VoLTE CDR Accessibility' WHEN 'VOLTE_RAN_ACBACC_25_ALL' THEN 'VoLTE RAN Accessibility' WHEN 'LTE_PS_DVOL_25' THEN 'LTE Data Volume' WHEN 'NR_DATAVOL_F1U_25' THEN 'NR Data Volume' ELSE metric END ORDER BY metric) FROM metrics) AS labels,
       (SELECT min(day) FROM scorecard) AS min_day, (SELECT max(day) FROM scorecard) AS max_day,
       (SELECT count(*) FROM scorecard) AS row_count,
       (SELECT map_from_entries(list((metric, a))) FROM metrics) AS avg_stored_impact
