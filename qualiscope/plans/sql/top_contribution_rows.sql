-- The five catalog rows with the largest raw contribution.
SELECT site_id, metric, (CASE WHEN isfinite(extra_failures) AND extra_failures > 0 THEN extra_failures ELSE 0.0 END) AS extra_failures, coalesce(idx_contr, 0.0) AS idx_contr,
       vendor, cluster, submarket, period_start
FROM contribution
WHERE period_start IS NOT NULL AND metric IN ('VOICE_CDR_RET_25', 'LTE_IQI_NS_ESO_25', 'LTE_IQI_RSRP_25', 'LTE_IQI_QUALITY_25', 'VOLTE_RAN_ACBACC_25_ALL', 'VOLTE_CDR_MOMT_ACC_25', 'ALLRAT_DACC_25', 'ALLRAT_DL_TPUT_25', 'ALLRAT_UL_TPUT_25', 'ALLRAT_DDR_25', 'VOLTE_WIFI_CDR_25')
ORDER BY idx_contr DESC NULLS LAST, site_id, metric, period_start
LIMIT 5
