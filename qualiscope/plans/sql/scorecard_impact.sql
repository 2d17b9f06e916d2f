-- Every scorecard row with its recomputed impact.
SELECT day, market, metric, value, impact AS stored_impact, (CASE WHEN value IS NULL THEN NULL WHEN isfinite((CASE WHEN metric = 'LTE_IQI_NS_ESO_25' THEN 20.0 * (1.0 - exp(-16.961727679 * value)) WHEN metric = 'LTE_IQI_QUALITY_25' THEN 10.0 * (1.0 - exp(-5.645451413 * value)) WHEN metric = 'VOLTE_CDR_MOMT_ACC_25' THEN 10.0 * (1.0 - exp(-14.947954404 * value)) WHEN metric = 'VOICE_CDR_RET_25' THEN 20.0 * (1.0 - exp(-44.673178216 * value)) WHEN metric = 'VOLTE_RAN_ACBACC_25_ALL' THEN 10.0 * (1.0 - exp(-41.884613262 * value)) WHEN metric = 'ALLRAT_UL_TPUT_25' THEN 5.0 * exp(-0.002014335 * value) ELSE 0.0 END)) THEN (CASE WHEN metric = 'LTE_IQI_NS_ESO_25' THEN 20.0 * (1.0 - exp(-16.961727679 * value)) WHEN metric = 'LTE_IQI_QUALITY_25' THEN 10.0 * (1.0 - exp(-5.645451413 * value)) WHEN metric = 'VOLTE_CDR_MOMT_ACC_25' THEN 10.0 * (1.0 - exp(-14.947954404 * value)) WHEN metric = 'VOICE_CDR_RET_25' THEN 20.0 * (1.0 - exp(-44.673178216 * value)) WHEN metric = 'VOLTE_RAN_ACBACC_25_ALL' THEN 10.0 * (1.0 - exp(-41.884613262 * value)) WHEN metric = 'ALLRAT_UL_TPUT_25' THEN 5.0 * exp(-0.002014335 * value) ELSE 0.0 END) ELSE 0.0 END) AS impact FROM scorecard
