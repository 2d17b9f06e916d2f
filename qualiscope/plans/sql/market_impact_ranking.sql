-- Markets by points lost under the penalty curves.
WITH scored AS (SELECT day, market, metric, value, (CASE WHEN value IS NULL THEN NULL WHEN isfinite((CASE WHEN metric = 'LTE_IQI_NS_ESO_25' THEN 20.0 * (1.0 - exp(-16.961727679 * value)) WHEN metric = 'LTE_IQI_QUALITY_25' THEN 10.0 * (1.0 - exp(-5.645451413 * value)) WHEN metric = 'VOLTE_CDR_MOMT_ACC_25' THEN 10.0 * (1.0 - exp(-14.947954404 * value)) WHEN metric = 'VOICE_CDR_RET_25' THEN 20.0 * (1.0 - exp(-44.673178216 * value)) WHEN metric = 'VOLTE_RAN_ACBACC_25_ALL' THEN 10.0 * (1.0 - exp(-41.884613262 * value)) WHEN metric = 'ALLRAT_UL_TPUT_25' THEN 5.0 * exp(-0.002014335 * value) ELSE 0.0 END)) THEN (CASE WHEN metric = 'LTE_IQI_NS_ESO_25' THEN 20.0 * (1.0 - exp(-16.961727679 * value)) WHEN metric = 'LTE_IQI_QUALITY_25' THEN 10.0 * (1.0 - exp(-5.645451413 * value)) WHEN metric = 'VOLTE_CDR_MOMT_ACC_25' THEN 10.0 * (1.0 - exp(-14.947954404 * value)) WHEN metric = 'VOICE_CDR_RET_25' THEN 20.0 * (1.0 - exp(-44.673178216 * value)) WHEN metric = 'VOLTE_RAN_ACBACC_25_ALL' THEN 10.0 * (1.0 - exp(-41.884613262 * value)) WHEN metric = 'ALLRAT_UL_TPUT_25' THEN 5.0 * exp(-0.002014335 * value) ELSE 0.0 END) ELSE 0.0 END) AS impact FROM scorecard),
per_metric AS (SELECT market, metric, avg(value) AS avg_value FROM scored GROUP BY ALL),
per_market AS (
    SELECT market, (CASE WHEN isfinite(coalesce(sum(impact), 0.0)) AND abs(coalesce(sum(impact), 0.0)) * 100.0 < 1e15 THEN floor((coalesce(sum(impact), 0.0)) * 100.0 + 0.5) / 100.0 ELSE (coalesce(sum(impact), 0.0)) END) AS total_impact,
           (CASE WHEN isfinite(coalesce(sum(impact) FILTER (WHERE metric = 'LTE_IQI_NS_ESO_25'), 0.0)) AND abs(coalesce(sum(impact) FILTER (WHERE metric = 'LTE_IQI_NS_ESO_25'), 0.0)) * 100.0 < 1e15 THEN floor((coalesce(sum(impact) FILTER (WHERE metric = 'LTE_IQI_NS_ESO_25'), 0.0)) * 100.0 + 0.5) / 100.0 ELSE (coalesce(sum(impact) FILTER (WHERE metric = 'LTE_IQI_NS_ESO_25'), 0.0)) END) AS ns_eso_impact,
           (CASE WHEN isfinite(coalesce(sum(impact) FILTER (WHERE metric = 'LTE_IQI_QUALITY_25'), 0.0)) AND abs(coalesce(sum(impact) FILTER (WHERE metric = 'LTE_IQI_QUALITY_25'), 0.0)) * 100.0 < 1e15 THEN floor((coalesce(sum(impact) FILTER (WHERE metric = 'LTE_IQI_QUALITY_25'), 0.0)) * 100.0 + 0.5) / 100.0 ELSE (coalesce(sum(impact) FILTER (WHERE metric = 'LTE_IQI_QUALITY_25'), 0.0)) END) AS quality_impact,
           (CASE WHEN isfinite(coalesce(sum(impact) FILTER (WHERE metric = 'ALLRAT_UL_TPUT_25'), 0.0)) AND abs(coalesce(sum(impact) FILTER (WHERE metric = 'ALLRAT_UL_TPUT_25'), 0.0)) * 100.0 < 1e15 THEN floor((coalesce(sum(impact) FILTER (WHERE metric = 'ALLRAT_UL_TPUT_25'), 0.0)) * 100.0 + 0.5) / 100.0 ELSE (coalesce(sum(impact) FILTER (WHERE metric = 'ALLRAT_UL_TPUT_25'), 0.0)) END) AS ul_tput_impact,
           (CASE WHEN isfinite(coalesce(sum(impact) FILTER (WHERE metric = 'VOLTE_CDR_MOMT_ACC_25'), 0.0)) AND abs(coalesce(sum(impact) FILTER (WHERE metric = 'VOLTE_CDR_MOMT_ACC_25'), 0.0)) * 100.0 < 1e15 THEN floor((coalesce(sum(impact) FILTER (WHERE metric = 'VOLTE_CDR_MOMT_ACC_25'), 0.0)) * 100.0 + 0.5) / 100.0 ELSE (coalesce(sum(impact) FILTER (WHERE metric = 'VOLTE_CDR_MOMT_ACC_25'), 0.0)) END) AS vcdr_acc_impact,
           (CASE WHEN isfinite(coalesce(sum(impact) FILTER (WHERE metric = 'VOICE_CDR_RET_25'), 0.0)) AND abs(coalesce(sum(impact) FILTER (WHERE metric = 'VOICE_CDR_RET_25'), 0.0)) * 100.0 < 1e15 THEN floor((coalesce(sum(impact) FILTER (WHERE metric = 'VOICE_CDR_RET_25'), 0.0)) * 100.0 + 0.5) / 100.0 ELSE (coalesce(sum(impact) FILTER (WHERE metric = 'VOICE_CDR_RET_25'), 0.0)) END) AS voice_drop_impact,
           (CASE WHEN isfinite(coalesce(sum(impact) FILTER (WHERE metric = 'VOLTE_RAN_ACBACC_25_ALL'), 0.0)) AND abs(coalesce(sum(impact) FILTER (WHERE metric = 'VOLTE_RAN_ACBACC_25_ALL'), 0.0)) * 100.0 < 1e15 THEN floor((coalesce(sum(impact) FILTER (WHERE metric = 'VOLTE_RAN_ACBACC_25_ALL'), 0.0)) * 100.0 + 0.5) / 100.0 ELSE (coalesce(sum(impact) FILTER (WHERE metric = 'VOLTE_RAN_ACBACC_25_ALL'), 0.0)) END) AS vran_acc_impact,
           count(*) AS record_count
    FROM scored GROUP BY market
),
maps AS (SELECT market, map_from_entries(list((metric, avg_value))) AS avg_metrics FROM per_metric GROUP BY market)
SELECT CAST(row_number() OVER (ORDER BY p.total_impact DESC NULLS LAST, p.market ASC NULLS FIRST) AS INTEGER) AS rank,
       p.market, p.total_impact, p.ns_eso_impact, p.quality_impact, p.ul_tput_impact, p.vcdr_acc_impact,
       p.voice_drop_impact, p.vran_acc_impact, m.avg_metrics, p.record_count
FROM per_market p JOIN maps m ON m.market IS NOT DISTINCT FROM p.market
ORDER BY rank
LIMIT 20
