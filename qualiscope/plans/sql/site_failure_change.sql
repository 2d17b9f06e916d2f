-- Day-over-day change on every site's failure grid.
WITH daily AS (
    SELECT site_id, metric, CAST(period_start AS DATE) AS day,
           (CASE WHEN isfinite(avg(extra_failures)) AND avg(extra_failures) > 0 THEN avg(extra_failures) ELSE 0.0 END) AS avg_failures,
           (CASE WHEN isfinite(avg(idx_contr)) THEN avg(idx_contr) ELSE 0.0 END) AS avg_contribution,
           max(cluster) AS cluster, max(submarket) AS submarket, 0 AS focus_level,
           CASE metric WHEN 'VOICE_CDR_RET_25' THEN 'V-CDR' WHEN 'LTE_IQI_NS_ESO_25' THEN 'NS/ESO' WHEN 'LTE_IQI_RSRP_25' THEN 'Quality RSRP' WHEN 'LTE_IQI_QUALITY_25' THEN 'Quality RSRQ' WHEN 'VOLTE_RAN_ACBACC_25_ALL' THEN 'V-ACC' WHEN 'VOLTE_CDR_MOMT_ACC_25' THEN 'V-ACC-E2E' WHEN 'ALLRAT_DACC_25' THEN 'D-ACC' WHEN 'ALLRAT_DL_TPUT_25' THEN 'DLTPUT' WHEN 'ALLRAT_UL_TPUT_25' THEN 'ULTPUT' WHEN 'ALLRAT_DDR_25' THEN 'D-RET' WHEN 'VOLTE_WIFI_CDR_25' THEN 'WIFI-RET' ELSE metric END AS metric_label
    FROM contribution
    WHERE starts_with(focus_level, '0') AND metric IN ('VOICE_CDR_RET_25', 'LTE_IQI_NS_ESO_25', 'LTE_IQI_RSRP_25', 'LTE_IQI_QUALITY_25', 'VOLTE_RAN_ACBACC_25_ALL', 'VOLTE_CDR_MOMT_ACC_25', 'ALLRAT_DACC_25', 'ALLRAT_DL_TPUT_25', 'ALLRAT_UL_TPUT_25', 'ALLRAT_DDR_25', 'VOLTE_WIFI_CDR_25')
    GROUP BY site_id, metric, CAST(period_start AS DATE)
),
grid AS (
    SELECT a.site_id, a.metric_label, b.day, coalesce(v.failures, 0.0) AS failures
    FROM (SELECT DISTINCT site_id, metric_label FROM daily) a
    JOIN (SELECT DISTINCT site_id, day FROM daily) b ON a.site_id = b.site_id
    LEFT JOIN (SELECT site_id, metric_label, day, sum(avg_failures) AS failures FROM daily GROUP BY ALL) v
      ON v.site_id = a.site_id AND v.metric_label = a.metric_label AND v.day = b.day
),
prev AS (SELECT *, lag(failures) OVER (PARTITION BY site_id, metric_label ORDER BY day) AS p FROM grid)
SELECT site_id, metric_label, day, failures, failures - p AS change,
       CASE WHEN p IS NULL THEN NULL WHEN p = 0 THEN 0.0 ELSE (CASE WHEN isfinite(100.0 * (failures - p) / p) AND abs(100.0 * (failures - p) / p) * 10.0 < 1e15 THEN floor((100.0 * (failures - p) / p) * 10.0 + 0.5) / 10.0 ELSE (100.0 * (failures - p) / p) END) END AS pct_change,
       CASE WHEN p IS NULL THEN NULL WHEN failures - p > 0 THEN 'up' WHEN failures - p < 0 THEN 'down' ELSE 'flat' END AS direction
FROM prev
