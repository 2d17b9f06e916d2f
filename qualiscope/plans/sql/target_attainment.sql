WITH goals AS (
    SELECT week, trim(split_part(reporting_key, ',', 3)) AS submarket, regexp_replace(metric, '_CQI25$', '') AS code,
           max(CASE WHEN NOT isnan(index_green) AND index_green <> 0 THEN index_green END) AS green,
           max(CASE WHEN NOT isnan(index_yellow) AND index_yellow <> 0 THEN index_yellow END) AS yellow
    FROM targets
    WHERE reporting_level = 3 AND metric LIKE '%_CQI25' AND len(string_split(reporting_key, ',')) >= 3
    GROUP BY ALL
), compared AS (
    SELECT week, g.submarket, code AS metric, green, yellow, avg(actual) AS actual, count(actual) AS row_count
    FROM goals g
    LEFT JOIN contribution c
        ON c.submarket = g.submarket AND c.metric = code AND focus_level LIKE '3%'
        AND CAST(period_start AS DATE) = CAST(period_end AS DATE)
        AND CAST(period_start AS DATE) BETWEEN week AND week + 6
        AND isfinite(actual) AND actual <> 0
    WHERE code IN (
        'VOICE_CDR_RET_25', 'LTE_IQI_NS_ESO_25', 'LTE_IQI_RSRP_25', 'LTE_IQI_QUALITY_25',
        'VOLTE_RAN_ACBACC_25_ALL', 'VOLTE_CDR_MOMT_ACC_25', 'ALLRAT_DACC_25', 'ALLRAT_DL_TPUT_25',
        'ALLRAT_UL_TPUT_25', 'ALLRAT_DDR_25', 'VOLTE_WIFI_CDR_25'
    )
    GROUP BY week, g.submarket, code, green, yellow
)
SELECT *, actual - green AS gap,
       CASE WHEN actual IS NULL OR green IS NULL OR yellow IS NULL THEN NULL
            WHEN actual >= green THEN 'GREEN' WHEN actual >= yellow THEN 'YELLOW' ELSE 'RED' END AS status
FROM compared
