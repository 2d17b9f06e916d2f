-- The national three-day offender ranking of every day of the history.
WITH days AS (
    SELECT unnest(generate_series(min(CAST(period_start AS DATE)), max(CAST(period_start AS DATE)), INTERVAL 1 DAY)) AS d
    FROM contribution
),
totals AS (
    SELECT CAST(d.d AS DATE) AS as_of, c.site_id,
           avg(extra_failures) AS avg_failures, sum(extra_failures) AS total_failures,
           avg(idx_contr) AS avg_contribution, sum(idx_contr) AS total_contribution, count(*) AS record_count
    FROM days d JOIN contribution c
      ON c.period_start >= CAST(d.d AS DATE) - INTERVAL 2 DAY
     AND c.period_end <= CAST(d.d AS DATE) + INTERVAL '23:59:59'
    WHERE starts_with(c.focus_level, '0') AND c.metric IN ('VOICE_CDR_RET_25', 'LTE_IQI_NS_ESO_25', 'LTE_IQI_RSRP_25', 'LTE_IQI_QUALITY_25', 'VOLTE_RAN_ACBACC_25_ALL', 'VOLTE_CDR_MOMT_ACC_25', 'ALLRAT_DACC_25', 'ALLRAT_DL_TPUT_25', 'ALLRAT_UL_TPUT_25', 'ALLRAT_DDR_25', 'VOLTE_WIFI_CDR_25')
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY as_of ORDER BY avg_contribution ASC NULLS LAST, site_id) AS rank
    FROM totals QUALIFY rank <= 1000
),
cleaned AS (SELECT r.as_of, r.rank, r.site_id, (CASE WHEN isfinite(r.avg_failures) AND r.avg_failures > 0 THEN r.avg_failures ELSE 0.0 END) AS avg_failures,
       (CASE WHEN isfinite(r.total_failures) AND r.total_failures > 0 THEN r.total_failures ELSE 0.0 END) AS total_failures,
       (CASE WHEN isfinite(r.avg_contribution) THEN r.avg_contribution ELSE 0.0 END) AS avg_contribution,
       (CASE WHEN isfinite(r.total_contribution) THEN r.total_contribution ELSE 0.0 END) AS total_contribution, r.record_count FROM ranked r),
shared AS (
    SELECT *, CASE WHEN sum(abs(total_contribution)) OVER (PARTITION BY as_of) = 0 THEN 0.0
                   ELSE 100.0 * abs(total_contribution) / sum(abs(total_contribution)) OVER (PARTITION BY as_of) END AS share_pct
    FROM cleaned
)
SELECT as_of, CAST(rank AS INTEGER) AS rank, site_id, avg_failures, total_failures, avg_contribution, total_contribution,
       record_count, share_pct, CASE WHEN share_pct >= 5 THEN 'CRITICAL' WHEN share_pct >= 2.5 THEN 'HIGH' WHEN share_pct >= 0.5 THEN 'MEDIUM' ELSE 'LOW' END AS severity
FROM shared
