-- Daily 5G cell KPIs as ratios of summed counters.
WITH kpis AS (
    SELECT ts, node, cell,
           (CASE WHEN isfinite(sum(coalesce(dl_kbytes, 0)) / 1000000.0) AND abs(sum(coalesce(dl_kbytes, 0)) / 1000000.0) * 10000.0 < 1e15 THEN floor((sum(coalesce(dl_kbytes, 0)) / 1000000.0) * 10000.0 + 0.5) / 10000.0 ELSE (sum(coalesce(dl_kbytes, 0)) / 1000000.0) END) AS dl_gb,
           (CASE WHEN isfinite(sum(coalesce(ul_kbytes, 0)) / 1000000.0) AND abs(sum(coalesce(ul_kbytes, 0)) / 1000000.0) * 10000.0 < 1e15 THEN floor((sum(coalesce(ul_kbytes, 0)) / 1000000.0) * 10000.0 + 0.5) / 10000.0 ELSE (sum(coalesce(ul_kbytes, 0)) / 1000000.0) END) AS ul_gb,
           (CASE WHEN isfinite((CASE WHEN sum(coalesce(dl_bearer_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(dl_bearer_kbits, 0)) / 1000.0 / sum(coalesce(dl_bearer_secs, 0)) END)) AND abs((CASE WHEN sum(coalesce(dl_bearer_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(dl_bearer_kbits, 0)) / 1000.0 / sum(coalesce(dl_bearer_secs, 0)) END)) * 10000.0 < 1e15 THEN floor(((CASE WHEN sum(coalesce(dl_bearer_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(dl_bearer_kbits, 0)) / 1000.0 / sum(coalesce(dl_bearer_secs, 0)) END)) * 10000.0 + 0.5) / 10000.0 ELSE ((CASE WHEN sum(coalesce(dl_bearer_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(dl_bearer_kbits, 0)) / 1000.0 / sum(coalesce(dl_bearer_secs, 0)) END)) END) AS dl_bearer_mbps,
           (CASE WHEN isfinite((CASE WHEN sum(coalesce(ul_bearer_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(ul_bearer_kbits, 0)) / 1000.0 / sum(coalesce(ul_bearer_secs, 0)) END)) AND abs((CASE WHEN sum(coalesce(ul_bearer_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(ul_bearer_kbits, 0)) / 1000.0 / sum(coalesce(ul_bearer_secs, 0)) END)) * 10000.0 < 1e15 THEN floor(((CASE WHEN sum(coalesce(ul_bearer_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(ul_bearer_kbits, 0)) / 1000.0 / sum(coalesce(ul_bearer_secs, 0)) END)) * 10000.0 + 0.5) / 10000.0 ELSE ((CASE WHEN sum(coalesce(ul_bearer_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(ul_bearer_kbits, 0)) / 1000.0 / sum(coalesce(ul_bearer_secs, 0)) END)) END) AS ul_bearer_mbps,
           (CASE WHEN isfinite((CASE WHEN sum(coalesce(dl_cell_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(dl_cell_kbits, 0)) / 1000.0 / sum(coalesce(dl_cell_secs, 0)) END)) AND abs((CASE WHEN sum(coalesce(dl_cell_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(dl_cell_kbits, 0)) / 1000.0 / sum(coalesce(dl_cell_secs, 0)) END)) * 10000.0 < 1e15 THEN floor(((CASE WHEN sum(coalesce(dl_cell_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(dl_cell_kbits, 0)) / 1000.0 / sum(coalesce(dl_cell_secs, 0)) END)) * 10000.0 + 0.5) / 10000.0 ELSE ((CASE WHEN sum(coalesce(dl_cell_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(dl_cell_kbits, 0)) / 1000.0 / sum(coalesce(dl_cell_secs, 0)) END)) END) AS dl_cell_mbps,
           (CASE WHEN isfinite((CASE WHEN sum(coalesce(ul_cell_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(ul_cell_kbits, 0)) / 1000.0 / sum(coalesce(ul_cell_secs, 0)) END)) AND abs((CASE WHEN sum(coalesce(ul_cell_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(ul_cell_kbits, 0)) / 1000.0 / sum(coalesce(ul_cell_secs, 0)) END)) * 10000.0 < 1e15 THEN floor(((CASE WHEN sum(coalesce(ul_cell_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(ul_cell_kbits, 0)) / 1000.0 / sum(coalesce(ul_cell_secs, 0)) END)) * 10000.0 + 0.5) / 10000.0 ELSE ((CASE WHEN sum(coalesce(ul_cell_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(ul_cell_kbits, 0)) / 1000.0 / sum(coalesce(ul_cell_secs, 0)) END)) END) AS ul_cell_mbps,
           (CASE WHEN isfinite((CASE WHEN sum(coalesce(dl_single_tti_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(dl_single_tti_kbits, 0)) / 1000.0 / sum(coalesce(dl_single_tti_secs, 0)) END)) AND abs((CASE WHEN sum(coalesce(dl_single_tti_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(dl_single_tti_kbits, 0)) / 1000.0 / sum(coalesce(dl_single_tti_secs, 0)) END)) * 10000.0 < 1e15 THEN floor(((CASE WHEN sum(coalesce(dl_single_tti_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(dl_single_tti_kbits, 0)) / 1000.0 / sum(coalesce(dl_single_tti_secs, 0)) END)) * 10000.0 + 0.5) / 10000.0 ELSE ((CASE WHEN sum(coalesce(dl_single_tti_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(dl_single_tti_kbits, 0)) / 1000.0 / sum(coalesce(dl_single_tti_secs, 0)) END)) END) AS dl_single_tti_mbps,
           (CASE WHEN isfinite((CASE WHEN sum(coalesce(dl_total_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(dl_total_kbits, 0)) / 1000.0 / sum(coalesce(dl_total_secs, 0)) END)) AND abs((CASE WHEN sum(coalesce(dl_total_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(dl_total_kbits, 0)) / 1000.0 / sum(coalesce(dl_total_secs, 0)) END)) * 10000.0 < 1e15 THEN floor(((CASE WHEN sum(coalesce(dl_total_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(dl_total_kbits, 0)) / 1000.0 / sum(coalesce(dl_total_secs, 0)) END)) * 10000.0 + 0.5) / 10000.0 ELSE ((CASE WHEN sum(coalesce(dl_total_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(dl_total_kbits, 0)) / 1000.0 / sum(coalesce(dl_total_secs, 0)) END)) END) AS dl_total_mbps,
           CASE WHEN sum(dl_nsa_kbits) IS NULL OR sum(dl_nsa_secs) IS NULL THEN NULL ELSE (CASE WHEN isfinite((CASE WHEN sum(dl_nsa_secs) = 0 THEN 0.0 ELSE sum(dl_nsa_kbits) / 1000.0 / sum(dl_nsa_secs) END)) AND abs((CASE WHEN sum(dl_nsa_secs) = 0 THEN 0.0 ELSE sum(dl_nsa_kbits) / 1000.0 / sum(dl_nsa_secs) END)) * 10000.0 < 1e15 THEN floor(((CASE WHEN sum(dl_nsa_secs) = 0 THEN 0.0 ELSE sum(dl_nsa_kbits) / 1000.0 / sum(dl_nsa_secs) END)) * 10000.0 + 0.5) / 10000.0 ELSE ((CASE WHEN sum(dl_nsa_secs) = 0 THEN 0.0 ELSE sum(dl_nsa_kbits) / 1000.0 / sum(dl_nsa_secs) END)) END) END AS dl_nsa_mbps,
           CASE WHEN sum(dl_sa_kbits) IS NULL OR sum(dl_sa_secs) IS NULL THEN NULL ELSE (CASE WHEN isfinite((CASE WHEN sum(dl_sa_secs) = 0 THEN 0.0 ELSE sum(dl_sa_kbits) / 1000.0 / sum(dl_sa_secs) END)) AND abs((CASE WHEN sum(dl_sa_secs) = 0 THEN 0.0 ELSE sum(dl_sa_kbits) / 1000.0 / sum(dl_sa_secs) END)) * 10000.0 < 1e15 THEN floor(((CASE WHEN sum(dl_sa_secs) = 0 THEN 0.0 ELSE sum(dl_sa_kbits) / 1000.0 / sum(dl_sa_secs) END)) * 10000.0 + 0.5) / 10000.0 ELSE ((CASE WHEN sum(dl_sa_secs) = 0 THEN 0.0 ELSE sum(dl_sa_kbits) / 1000.0 / sum(dl_sa_secs) END)) END) END AS dl_sa_mbps
    FROM cell_counters GROUP BY ts, node, cell
)
SELECT * FROM kpis
