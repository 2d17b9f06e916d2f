-- Days on which a site's failures were more than five times the median of its 28 days before.
WITH per_metric AS (
    SELECT site_id, CAST(period_start AS DATE) AS day, metric,
           sum(CASE WHEN isfinite(extra_failures) AND extra_failures > 0 THEN extra_failures ELSE 0.0 END) AS failures
    FROM contribution
    WHERE starts_with(focus_level, '0') AND CAST(period_end AS DATE) = CAST(period_start AS DATE)
      AND metric IN ('VOICE_CDR_RET_25', 'LTE_IQI_NS_ESO_25', 'LTE_IQI_RSRP_25', 'LTE_IQI_QUALITY_25', 'VOLTE_RAN_ACBACC_25_ALL', 'VOLTE_CDR_MOMT_ACC_25', 'ALLRAT_DACC_25', 'ALLRAT_DL_TPUT_25', 'ALLRAT_UL_TPUT_25', 'ALLRAT_DDR_25', 'VOLTE_WIFI_CDR_25')
    GROUP BY ALL
),
per_day AS (SELECT site_id, day, sum(failures) AS failures FROM per_metric GROUP BY ALL),
top AS (
    SELECT * FROM per_metric
    QUALIFY row_number() OVER (PARTITION BY site_id, day ORDER BY failures DESC, metric) = 1
),
levels AS (
    SELECT d.site_id, d.day, d.failures, median(e.failures) AS usual
    FROM per_day d JOIN per_day e ON e.site_id = d.site_id AND e.day BETWEEN d.day - 28 AND d.day - 1
    GROUP BY ALL
    HAVING count(*) >= 7
)
SELECT l.site_id, l.day, l.failures, l.usual, t.metric, t.failures AS metric_failures
FROM levels l JOIN top t ON t.site_id = l.site_id AND t.day = l.day
WHERE l.failures > 5 * l.usual
