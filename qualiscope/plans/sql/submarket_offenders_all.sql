-- Submarket offender ranking with severity for every submarket.
WITH totals AS (
    SELECT submarket, site_id, avg(extra_failures) AS avg_failures, sum(extra_failures) AS total_failures,
           avg(idx_contr) AS avg_contribution, sum(idx_contr) AS total_contribution, count(*) AS record_count,
           max(cluster) AS cluster
    FROM contribution
    WHERE starts_with(focus_level, '3') AND metric IN ('VOICE_CDR_RET_25', 'LTE_IQI_NS_ESO_25', 'LTE_IQI_RSRP_25', 'LTE_IQI_QUALITY_25', 'VOLTE_RAN_ACBACC_25_ALL', 'VOLTE_CDR_MOMT_ACC_25', 'ALLRAT_DACC_25', 'ALLRAT_DL_TPUT_25', 'ALLRAT_UL_TPUT_25', 'ALLRAT_DDR_25', 'VOLTE_WIFI_CDR_25') AND submarket IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY submarket ORDER BY avg_contribution ASC NULLS LAST, site_id) AS rank
    FROM totals QUALIFY rank <= 1000
),
cleaned AS (SELECT r.submarket, r.rank, r.site_id, (CASE WHEN isfinite(r.avg_failures) AND r.avg_failures > 0 THEN r.avg_failures ELSE 0.0 END) AS avg_failures,
       (CASE WHEN isfinite(r.total_failures) AND r.total_failures > 0 THEN r.total_failures ELSE 0.0 END) AS total_failures,
       (CASE WHEN isfinite(r.avg_contribution) THEN r.avg_contribution ELSE 0.0 END) AS avg_contribution,
       (CASE WHEN isfinite(r.total_contribution) THEN r.total_contribution ELSE 0.0 END) AS total_contribution, r.record_count, r.cluster FROM ranked r),
shared AS (
    SELECT *, CASE WHEN sum(abs(total_contribution)) OVER (PARTITION BY submarket) = 0 THEN 0.0
                   ELSE 100.0 * abs(total_contribution) / sum(abs(total_contribution)) OVER (PARTITION BY submarket) END AS share_pct
    FROM cleaned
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
SELECT s.submarket, CAST(s.rank AS INTEGER) AS rank, s.site_id, s.avg_failures, s.total_failures, s.avg_contribution,
       s.total_contribution, s.record_count, s.cluster, s.share_pct, CASE WHEN s.share_pct >= 5 THEN 'CRITICAL' WHEN s.share_pct >= 2.5 THEN 'HIGH' WHEN s.share_pct >= 0.5 THEN 'MEDIUM' ELSE 'LOW' END AS severity,
       CASE WHEN f.submarket IS NULL THEN NULL ELSE coalesce(l.district, '-') END AS district
FROM shared s
LEFT JOIN lookup l ON l.submarket = s.submarket AND l.site_id = s.site_id
LEFT JOIN files f ON f.submarket = s.submarket
