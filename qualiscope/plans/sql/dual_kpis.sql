-- Daily dual-connectivity throughputs per cell.
WITH duals AS (
    SELECT ts, node, cell,
           (CASE WHEN isfinite((CASE WHEN sum(coalesce(dl_dual_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(dl_dual_kbits, 0)) / 1000.0 / sum(coalesce(dl_dual_secs, 0)) END)) AND abs((CASE WHEN sum(coalesce(dl_dual_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(dl_dual_kbits, 0)) / 1000.0 / sum(coalesce(dl_dual_secs, 0)) END)) * 10000.0 < 1e15 THEN floor(((CASE WHEN sum(coalesce(dl_dual_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(dl_dual_kbits, 0)) / 1000.0 / sum(coalesce(dl_dual_secs, 0)) END)) * 10000.0 + 0.5) / 10000.0 ELSE ((CASE WHEN sum(coalesce(dl_dual_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(dl_dual_kbits, 0)) / 1000.0 / sum(coalesce(dl_dual_secs, 0)) END)) END) AS dl_dual_mbps,
           (CASE WHEN isfinite((CASE WHEN sum(coalesce(dl_dual_covered_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(dl_dual_covered_kbits, 0)) / 1000.0 / sum(coalesce(dl_dual_covered_secs, 0)) END)) AND abs((CASE WHEN sum(coalesce(dl_dual_covered_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(dl_dual_covered_kbits, 0)) / 1000.0 / sum(coalesce(dl_dual_covered_secs, 0)) END)) * 10000.0 < 1e15 THEN floor(((CASE WHEN sum(coalesce(dl_dual_covered_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(dl_dual_covered_kbits, 0)) / 1000.0 / sum(coalesce(dl_dual_covered_secs, 0)) END)) * 10000.0 + 0.5) / 10000.0 ELSE ((CASE WHEN sum(coalesce(dl_dual_covered_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(dl_dual_covered_kbits, 0)) / 1000.0 / sum(coalesce(dl_dual_covered_secs, 0)) END)) END) AS dl_dual_covered_mbps
    FROM cell_dual_counters GROUP BY ts, node, cell
)
SELECT * FROM duals
