-- Worst national sites over the three days ending 2025-04-01, with severity.
WITH totals AS (
    SELECT site_id,
           avg(extra_failures) AS avg_failures, sum(extra_failures) AS total_failures,
           avg(idx_contr) AS avg_contribution, sum(idx_contr) AS total_contribution,
           count(*) AS record_count, max(cluster) AS cluster, max(submarket) AS submarket,
           avg(actual) AS avg_actual, avg(target) AS avg_target,
           min(period_start) AS earliest_period, max(period_end) AS latest_period
    FROM contribution
    WHERE starts_with(focus_level, '0') AND metric IN ('VOICE_CDR_RET_25', 'LTE_IQI_NS_ESO_25', 'LTE_IQI_RSRP_25', 'LTE_IQI_QUALITY_25', 'VOLTE_RAN_ACBACC_25_ALL', 'VOLTE_CDR_MOMT_ACC_25', 'ALLRAT_DACC_25', 'ALLRAT_DL_TPUT_25', 'ALLRAT_UL_TPUT_25', 'ALLRAT_DDR_25', 'VOLTE_WIFI_CDR_25') AND period_start >= TIMESTAMP '2025-03-30 00:00:00' AND period_end <= TIMESTAMP '2025-04-01 23:59:59'
    GROUP BY site_id
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY avg_contribution ASC NULLS LAST, site_id ASC) AS rank
    FROM totals
    QUALIFY rank <= 1000
),
cleaned AS (
    SELECT r.rank, r.site_id, (CASE WHEN isfinite(r.avg_failures) AND r.avg_failures > 0 THEN r.avg_failures ELSE 0.0 END) AS avg_failures,
       (CASE WHEN isfinite(r.total_failures) AND r.total_failures > 0 THEN r.total_failures ELSE 0.0 END) AS total_failures,
       (CASE WHEN isfinite(r.avg_contribution) THEN r.avg_contribution ELSE 0.0 END) AS avg_contribution,
       (CASE WHEN isfinite(r.total_contribution) THEN r.total_contribution ELSE 0.0 END) AS total_contribution, r.record_count
    FROM ranked r
),
shared AS (
    SELECT *, CASE WHEN sum(abs(total_contribution)) OVER () = 0 THEN 0.0
                   ELSE 100.0 * abs(total_contribution) / sum(abs(total_contribution)) OVER () END AS share_pct
    FROM cleaned
)
SELECT CAST(rank AS INTEGER) AS rank, site_id, avg_failures, total_failures, avg_contribution, total_contribution,
       record_count, share_pct, CASE WHEN share_pct >= 5 THEN 'CRITICAL' WHEN share_pct >= 2.5 THEN 'HIGH' WHEN share_pct >= 0.5 THEN 'MEDIUM' ELSE 'LOW' END AS severity
FROM shared
