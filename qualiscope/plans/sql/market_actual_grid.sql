-- Label x day grid of the market actual trend, gaps and zeros empty.
WITH totals AS (
    SELECT site_id,
           avg(extra_failures) AS avg_failures, sum(extra_failures) AS total_failures,
           avg(idx_contr) AS avg_contribution, sum(idx_contr) AS total_contribution,
           count(*) AS record_count, max(cluster) AS cluster, max(submarket) AS submarket,
           avg(actual) AS avg_actual, avg(target) AS avg_target,
           min(period_start) AS earliest_period, max(period_end) AS latest_period
    FROM contribution
    WHERE starts_with(focus_level, '0') AND metric IN ('VOICE_CDR_RET_25', 'LTE_IQI_NS_ESO_25', 'LTE_IQI_RSRP_25', 'LTE_IQI_QUALITY_25', 'VOLTE_RAN_ACBACC_25_ALL', 'VOLTE_CDR_MOMT_ACC_25', 'ALLRAT_DACC_25', 'ALLRAT_DL_TPUT_25', 'ALLRAT_UL_TPUT_25', 'ALLRAT_DDR_25', 'VOLTE_WIFI_CDR_25')
    GROUP BY site_id
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY avg_contribution ASC NULLS LAST, site_id ASC) AS rank
    FROM totals
    QUALIFY rank <= 1000
),
trend AS (
    SELECT CAST(earliest_period AS DATE) AS day, 'All' AS metric, avg(avg_actual) AS value, count(*) AS count
    FROM ranked
    WHERE avg_actual IS NOT NULL AND NOT isnan(avg_actual) AND avg_actual <> 0 AND earliest_period IS NOT NULL
    GROUP BY ALL
)
SELECT m.metric, d.day, nullif(t.value, 0.0) AS value
FROM (SELECT DISTINCT metric FROM trend) m CROSS JOIN (SELECT DISTINCT day FROM trend) d
LEFT JOIN trend t ON t.metric = m.metric AND t.day = d.day
