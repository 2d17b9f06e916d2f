-- National failure counts for period starts from 2025-03-30 to 2025-04-01.
SELECT count(DISTINCT site_id) AS total_sites,
       count(*) AS total_records,
       (CASE WHEN isfinite(sum(extra_failures)) AND sum(extra_failures) > 0 THEN sum(extra_failures) ELSE 0.0 END) AS total_failures,
       (CASE WHEN isfinite(avg(extra_failures)) AND avg(extra_failures) > 0 THEN avg(extra_failures) ELSE 0.0 END) AS avg_failures,
       (CASE WHEN isfinite(max(extra_failures)) AND max(extra_failures) > 0 THEN max(extra_failures) ELSE 0.0 END) AS max_failures,
       count(*) FILTER (WHERE isnan(extra_failures) OR extra_failures > 10000) AS critical_rows,
       count(*) FILTER (WHERE NOT isnan(extra_failures) AND extra_failures >= 1001 AND extra_failures <= 10000) AS high_rows,
       count(*) FILTER (WHERE NOT isnan(extra_failures) AND extra_failures >= 101 AND extra_failures <= 1000) AS medium_rows,
       count(*) FILTER (WHERE NOT isnan(extra_failures) AND extra_failures <= 100) AS low_rows
FROM contribution
WHERE starts_with(focus_level, '0') AND metric IN ('VOICE_CDR_RET_25', 'LTE_IQI_NS_ESO_25', 'LTE_IQI_RSRP_25', 'LTE_IQI_QUALITY_25', 'VOLTE_RAN_ACBACC_25_ALL', 'VOLTE_CDR_MOMT_ACC_25', 'ALLRAT_DACC_25', 'ALLRAT_DL_TPUT_25', 'ALLRAT_UL_TPUT_25', 'ALLRAT_DDR_25', 'VOLTE_WIFI_CDR_25') AND period_start >= TIMESTAMP '2025-03-30 00:00:00' AND period_start <= TIMESTAMP '2025-04-01 23:59:59'
