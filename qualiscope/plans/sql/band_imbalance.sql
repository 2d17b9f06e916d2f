-- Node sectors whose volume is most uneven across bands.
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
),
duals AS (
    SELECT ts, node, cell,
           (CASE WHEN isfinite((CASE WHEN sum(coalesce(dl_dual_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(dl_dual_kbits, 0)) / 1000.0 / sum(coalesce(dl_dual_secs, 0)) END)) AND abs((CASE WHEN sum(coalesce(dl_dual_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(dl_dual_kbits, 0)) / 1000.0 / sum(coalesce(dl_dual_secs, 0)) END)) * 10000.0 < 1e15 THEN floor(((CASE WHEN sum(coalesce(dl_dual_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(dl_dual_kbits, 0)) / 1000.0 / sum(coalesce(dl_dual_secs, 0)) END)) * 10000.0 + 0.5) / 10000.0 ELSE ((CASE WHEN sum(coalesce(dl_dual_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(dl_dual_kbits, 0)) / 1000.0 / sum(coalesce(dl_dual_secs, 0)) END)) END) AS dl_dual_mbps,
           (CASE WHEN isfinite((CASE WHEN sum(coalesce(dl_dual_covered_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(dl_dual_covered_kbits, 0)) / 1000.0 / sum(coalesce(dl_dual_covered_secs, 0)) END)) AND abs((CASE WHEN sum(coalesce(dl_dual_covered_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(dl_dual_covered_kbits, 0)) / 1000.0 / sum(coalesce(dl_dual_covered_secs, 0)) END)) * 10000.0 < 1e15 THEN floor(((CASE WHEN sum(coalesce(dl_dual_covered_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(dl_dual_covered_kbits, 0)) / 1000.0 / sum(coalesce(dl_dual_covered_secs, 0)) END)) * 10000.0 + 0.5) / 10000.0 ELSE ((CASE WHEN sum(coalesce(dl_dual_covered_secs, 0)) = 0 THEN 0.0 ELSE sum(coalesce(dl_dual_covered_kbits, 0)) / 1000.0 / sum(coalesce(dl_dual_covered_secs, 0)) END)) END) AS dl_dual_covered_mbps
    FROM cell_dual_counters GROUP BY ts, node, cell
),
base AS (
    SELECT strftime(k.ts, '%Y-%m-%d') AS day, k.node, k.cell, k.dl_gb, k.ul_gb,
           coalesce(k.dl_bearer_mbps, 0.0) AS dl_bearer_mbps,
           coalesce(k.ul_bearer_mbps, 0.0) AS ul_bearer_mbps,
           coalesce(k.dl_cell_mbps, 0.0) AS dl_cell_mbps,
           coalesce(k.ul_cell_mbps, 0.0) AS ul_cell_mbps,
           coalesce(k.dl_single_tti_mbps, 0.0) AS dl_single_tti_mbps,
           coalesce(k.dl_total_mbps, 0.0) AS dl_total_mbps,
           coalesce(k.dl_nsa_mbps, 0.0) AS dl_nsa_mbps,
           coalesce(k.dl_sa_mbps, 0.0) AS dl_sa_mbps,
           coalesce(d.dl_dual_mbps, 0.0) AS dl_dual_mbps, coalesce(d.dl_dual_covered_mbps, 0.0) AS dl_dual_covered_mbps,
           CASE WHEN regexp_extract(k.cell, '_N([0-9]{3})([A-Z]?)_([0-9]?)', 1) = '' THEN 'Unknown'
            WHEN regexp_extract(k.cell, '_N([0-9]{3})([A-Z]?)_([0-9]?)', 1) = '077' AND regexp_extract(k.cell, '_N([0-9]{3})([A-Z]?)_([0-9]?)', 2) <> ''
                 AND regexp_extract(k.cell, '_N([0-9]{3})([A-Z]?)_([0-9]?)', 3) = '1' THEN 'CBand'
            WHEN regexp_extract(k.cell, '_N([0-9]{3})([A-Z]?)_([0-9]?)', 1) = '077' AND regexp_extract(k.cell, '_N([0-9]{3})([A-Z]?)_([0-9]?)', 2) <> ''
                 AND regexp_extract(k.cell, '_N([0-9]{3})([A-Z]?)_([0-9]?)', 3) = '2' THEN 'DOD'
            ELSE 'Band ' || CAST(CAST(regexp_extract(k.cell, '_N([0-9]{3})([A-Z]?)_([0-9]?)', 1) AS INTEGER) AS VARCHAR) END AS band,
           nullif(regexp_extract(k.cell, '^([^_]+)_N[0-9]{3}([A-Z])_[0-9]', 1), '') AS face,
           nullif(regexp_extract(k.cell, '^([^_]+)_N[0-9]{3}([A-Z])_[0-9]', 2), '') AS sector
    FROM kpis k LEFT JOIN duals d ON d.ts = k.ts AND d.node = k.node AND d.cell = k.cell
),
per_band AS (
    SELECT node, face, sector, band, sum(dl_gb + ul_gb) AS volume, min(cell) AS cell
    FROM base WHERE face IS NOT NULL AND sector IS NOT NULL GROUP BY ALL
),
g AS (
    SELECT node, face, sector, count(*) AS band_count, max(volume) AS max_vol, min(volume) AS min_vol, avg(volume) AS avg_vol,
           max(volume) - min(volume) AS delta,
           arg_min(band, (-volume, band)) AS max_vol_band, arg_min(cell, (-volume, band)) AS max_vol_cell,
           arg_min(band, (volume, band)) AS min_vol_band, arg_min(cell, (volume, band)) AS min_vol_cell
    FROM per_band GROUP BY ALL HAVING count(*) >= 2
),
kept AS (
    SELECT *, row_number() OVER (ORDER BY delta DESC NULLS LAST, node, face, sector) AS rank FROM g QUALIFY rank <= 10
)
SELECT CAST(k.rank AS INTEGER) AS rank, p.node, p.face, p.sector, p.band, p.cell, p.volume, k.band_count, k.max_vol, k.min_vol,
       k.avg_vol, k.delta, k.max_vol_band, k.max_vol_cell, k.min_vol_band, k.min_vol_cell
FROM per_band p JOIN kept k ON k.node = p.node AND k.face = p.face AND k.sector = p.sector
