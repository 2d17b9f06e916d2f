-- Offender ranking over every focus level, with vendor.
WITH totals AS (
    SELECT site_id,
           avg(extra_failures) AS avg_failures, sum(extra_failures) AS total_failures,
           avg(idx_contr) AS avg_contribution, sum(idx_contr) AS total_contribution,
           count(*) AS record_count, max(cluster) AS cluster, max(submarket) AS submarket,
           avg(actual) AS avg_actual, avg(target) AS avg_target,
           min(period_start) AS earliest_period, max(period_end) AS latest_period, max(vendor) AS vendor
    FROM contribution
    WHERE metric IN ('VOICE_CDR_RET_25', 'LTE_IQI_NS_ESO_25', 'LTE_IQI_RSRP_25', 'LTE_IQI_QUALITY_25', 'VOLTE_RAN_ACBACC_25_ALL', 'VOLTE_CDR_MOMT_ACC_25', 'ALLRAT_DACC_25', 'ALLRAT_DL_TPUT_25', 'ALLRAT_UL_TPUT_25', 'ALLRAT_DDR_25', 'VOLTE_WIFI_CDR_25')
    GROUP BY site_id
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY avg_contribution ASC NULLS LAST, site_id ASC) AS rank
    FROM totals
    QUALIFY rank <= 1000
)
SELECT CAST(r.rank AS INTEGER) AS rank, r.site_id, 'All' AS metric,
       (CASE WHEN isfinite(r.avg_failures) AND r.avg_failures > 0 THEN r.avg_failures ELSE 0.0 END) AS avg_failures,
       (CASE WHEN isfinite(r.total_failures) AND r.total_failures > 0 THEN r.total_failures ELSE 0.0 END) AS total_failures,
       (CASE WHEN isfinite(r.avg_contribution) THEN r.avg_contribution ELSE 0.0 END) AS avg_contribution,
       (CASE WHEN isfinite(r.total_contribution) THEN r.total_contribution ELSE 0.0 END) AS total_contribution,
       r.record_count, r.cluster, r.submarket, r.avg_actual, r.avg_target,
       r.earliest_period, r.latest_period, r.vendor
FROM ranked r
