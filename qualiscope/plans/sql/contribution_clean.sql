-- Every contribution row with level, cleaned measures, catalog flag and grain.
SELECT *,
       CASE WHEN regexp_matches(substr(focus_level, 1, 1), '^[0-9]$') THEN CAST(substr(focus_level, 1, 1) AS INTEGER) END AS level,
       (CASE WHEN isfinite(extra_failures) AND extra_failures > 0 THEN extra_failures ELSE 0.0 END) AS failures,
       (CASE WHEN isfinite(idx_contr) THEN idx_contr ELSE 0.0 END) AS contribution,
       coalesce(metric IN ('VOICE_CDR_RET_25', 'LTE_IQI_NS_ESO_25', 'LTE_IQI_RSRP_25', 'LTE_IQI_QUALITY_25', 'VOLTE_RAN_ACBACC_25_ALL', 'VOLTE_CDR_MOMT_ACC_25', 'ALLRAT_DACC_25', 'ALLRAT_DL_TPUT_25', 'ALLRAT_UL_TPUT_25', 'ALLRAT_DDR_25', 'VOLTE_WIFI_CDR_25'), false) AS in_catalog,
       CASE WHEN period_end IS NULL THEN 'open'
            WHEN CAST(period_end AS DATE) = CAST(period_start AS DATE) THEN 'daily'
            WHEN date_diff('day', CAST(period_start AS DATE), CAST(period_end AS DATE)) = 6 THEN 'weekly'
            ELSE 'other' END AS grain
FROM contribution
