-- Dashboard totals over the whole scorecard.
WITH scored AS (SELECT day, market, metric, value, (CASE WHEN value IS NULL THEN NULL WHEN isfinite((CASE WHEN metric = 'LTE_IQI_NS_ESO_25' THEN 20.0 * (1.0 - exp(-16.961727679 * value)) WHEN metric = 'LTE_IQI_QUALITY_25' THEN 10.0 * (1.0 - exp(-5.645451413 * value)) WHEN metric = 'VOLTE_CDR_MOMT_ACC_25' THEN 10.0 * (1.0 - exp(-14.947954404 * value)) WHEN metric = 'VOICE_CDR_RET_25' THEN 20.0 * (1.0 - exp(-44.673178216 * value)) WHEN metric = 'VOLTE_RAN_ACBACC_25_ALL' THEN 10.0 * (1.0 - exp(-41.884613262 * value)) WHEN metric = 'ALLRAT_UL_TPUT_25' THEN 5.0 * exp(-0.002014335 * value) ELSE 0.0 END)) THEN (CASE WHEN metric = 'LTE_IQI_NS_ESO_25' THEN 20.0 * (1.0 - exp(-16.961727679 * value)) WHEN metric = 'LTE_IQI_QUALITY_25' THEN 10.0 * (1.0 - exp(-5.645451413 * value)) WHEN metric = 'VOLTE_CDR_MOMT_ACC_25' THEN 10.0 * (1.0 - exp(-14.947954404 * value)) WHEN metric = 'VOICE_CDR_RET_25' THEN 20.0 * (1.0 - exp(-44.673178216 * value)) WHEN metric = 'VOLTE_RAN_ACBACC_25_ALL' THEN 10.0 * (1.0 - exp(-41.884613262 * value)) WHEN metric = 'ALLRAT_UL_TPUT_25' THEN 5.0 * exp(-0.002014335 * value) ELSE 0.0 END) ELSE 0.0 END) AS impact FROM scorecard),
per_metric AS (SELECT metric, sum(impact) AS s FROM scored GROUP BY metric)
SELECT count(*) AS total_records,
       count(DISTINCT market) + max(CASE WHEN market IS NULL THEN 1 ELSE 0 END) AS total_markets,
       (CASE WHEN isfinite(coalesce(sum(impact), 0.0)) AND abs(coalesce(sum(impact), 0.0)) * 100.0 < 1e15 THEN floor((coalesce(sum(impact), 0.0)) * 100.0 + 0.5) / 100.0 ELSE (coalesce(sum(impact), 0.0)) END) AS total_impact,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE (CASE WHEN isfinite(coalesce(sum(impact), 0.0) / count(*)) AND abs(coalesce(sum(impact), 0.0) / count(*)) * 10000.0 < 1e15 THEN floor((coalesce(sum(impact), 0.0) / count(*)) * 10000.0 + 0.5) / 10000.0 ELSE (coalesce(sum(impact), 0.0) / count(*)) END) END AS avg_impact_per_record,
       (SELECT map_from_entries(list((metric, (CASE WHEN isfinite(coalesce(s, 0.0)) AND abs(coalesce(s, 0.0)) * 100.0 < 1e15 THEN floor((coalesce(s, 0.0)) * 100.0 + 0.5) / 100.0 ELSE (coalesce(s, 0.0)) END)))) FROM per_metric) AS metric_impacts
FROM scored
