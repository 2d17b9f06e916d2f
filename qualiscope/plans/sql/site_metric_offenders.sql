-- Worst national sites for one metric (voice CDR retention), labelled.
WITH totals AS (
    SELECT site_id, metric,
           avg(extra_failures) AS avg_failures, sum(extra_failures) AS total_failures,
           avg(idx_contr) AS avg_contribution, sum(idx_contr) AS total_contribution,
           count(*) AS record_count, max(cluster) AS cluster, max(submarket) AS submarket,
           avg(actual) AS avg_actual, avg(target) AS avg_target,
           min(period_start) AS earliest_period, max(period_end) AS latest_period
    FROM contribution
    WHERE starts_with(focus_level, '0') AND metric IN ('VOICE_CDR_RET_25', 'LTE_IQI_NS_ESO_25', 'LTE_IQI_RSRP_25', 'LTE_IQI_QUALITY_25', 'VOLTE_RAN_ACBACC_25_ALL', 'VOLTE_CDR_MOMT_ACC_25', 'ALLRAT_DACC_25', 'ALLRAT_DL_TPUT_25', 'ALLRAT_UL_TPUT_25', 'ALLRAT_DDR_25', 'VOLTE_WIFI_CDR_25') AND metric = 'VOICE_CDR_RET_25'
    GROUP BY site_id, metric
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY avg_contribution ASC NULLS LAST, site_id ASC) AS rank
    FROM totals
    QUALIFY rank <= 1000
),
lookup AS (
    SELECT submarket, site_id, arg_max(district, line) AS district
    FROM (
        SELECT submarket, line,
               regexp_replace(site_id, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS site_id,
               regexp_replace(district, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS district
        FROM district_map
        WHERE district IS NOT NULL
    )
    GROUP BY submarket, site_id
),
files AS (SELECT DISTINCT submarket FROM district_map)
SELECT CAST(r.rank AS INTEGER) AS rank, r.site_id, CASE r.metric WHEN 'VOICE_CDR_RET_25' THEN 'V-CDR' WHEN 'LTE_IQI_NS_ESO_25' THEN 'NS/ESO' WHEN 'LTE_IQI_RSRP_25' THEN 'Quality RSRP' WHEN 'LTE_IQI_QUALITY_25' THEN 'Quality RSRQ' WHEN 'VOLTE_RAN_ACBACC_25_ALL' THEN 'V-ACC' WHEN 'VOLTE_CDR_MOMT_ACC_25' THEN 'V-ACC-E2E' WHEN 'ALLRAT_DACC_25' THEN 'D-ACC' WHEN 'ALLRAT_DL_TPUT_25' THEN 'DLTPUT' WHEN 'ALLRAT_UL_TPUT_25' THEN 'ULTPUT' WHEN 'ALLRAT_DDR_25' THEN 'D-RET' WHEN 'VOLTE_WIFI_CDR_25' THEN 'WIFI-RET' ELSE r.metric END AS metric,
       CASE WHEN f.submarket IS NULL THEN NULL ELSE coalesce(l.district, '-') END AS district,
       (CASE WHEN isfinite(r.avg_failures) AND r.avg_failures > 0 THEN r.avg_failures ELSE 0.0 END) AS avg_failures,
       (CASE WHEN isfinite(r.total_failures) AND r.total_failures > 0 THEN r.total_failures ELSE 0.0 END) AS total_failures,
       (CASE WHEN isfinite(r.avg_contribution) THEN r.avg_contribution ELSE 0.0 END) AS avg_contribution,
       (CASE WHEN isfinite(r.total_contribution) THEN r.total_contribution ELSE 0.0 END) AS total_contribution,
       r.record_count, r.cluster, r.submarket, r.avg_actual, r.avg_target,
       r.earliest_period, r.latest_period, 0 AS focus_level
FROM ranked r
LEFT JOIN lookup l ON l.submarket = r.submarket AND l.site_id = r.site_id
LEFT JOIN files f ON f.submarket = r.submarket
