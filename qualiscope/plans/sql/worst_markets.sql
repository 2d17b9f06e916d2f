-- The five markets with the largest summed impact.
WITH scored AS (SELECT day, market, metric, value, (CASE WHEN value IS NULL THEN NULL WHEN isfinite((CASE WHEN metric = 'LTE_IQI_NS_ESO_25' THEN 20.0 * (1.0 - exp(-16.961727679 * value)) WHEN metric = 'LTE_IQI_QUALITY_25' THEN 10.0 * (1.0 - exp(-5.645451413 * value)) WHEN metric = 'VOLTE_CDR_MOMT_ACC_25' THEN 10.0 * (1.0 - exp(-14.947954404 * value)) WHEN metric = 'VOICE_CDR_RET_25' THEN 20.0 * (1.0 - exp(-44.673178216 * value)) WHEN metric = 'VOLTE_RAN_ACBACC_25_ALL' THEN 10.0 * (1.0 - exp(-41.884613262 * value)) WHEN metric = 'ALLRAT_UL_TPUT_25' THEN 5.0 * exp(-0.002014335 * value) ELSE 0.0 END)) THEN (CASE WHEN metric = 'LTE_IQI_NS_ESO_25' THEN 20.0 * (1.0 - exp(-16.961727679 * value)) WHEN metric = 'LTE_IQI_QUALITY_25' THEN 10.0 * (1.0 - exp(-5.645451413 * value)) WHEN metric = 'VOLTE_CDR_MOMT_ACC_25' THEN 10.0 * (1.0 - exp(-14.947954404 * value)) WHEN metric = 'VOICE_CDR_RET_25' THEN 20.0 * (1.0 - exp(-44.673178216 * value)) WHEN metric = 'VOLTE_RAN_ACBACC_25_ALL' THEN 10.0 * (1.0 - exp(-41.884613262 * value)) WHEN metric = 'ALLRAT_UL_TPUT_25' THEN 5.0 * exp(-0.002014335 * value) ELSE 0.0 END) ELSE 0.0 END) AS impact FROM scorecard),
per AS (SELECT market, sum(impact) AS s FROM scored GROUP BY market)
SELECT CAST(row_number() OVER (ORDER BY s DESC NULLS LAST, market ASC NULLS FIRST) AS INTEGER) AS rank, market,
       (CASE WHEN isfinite(s) AND abs(s) * 100.0 < 1e15 THEN floor((s) * 100.0 + 0.5) / 100.0 ELSE (s) END) AS impact
FROM per ORDER BY rank LIMIT 5
