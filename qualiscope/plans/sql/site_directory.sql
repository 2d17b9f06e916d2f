-- One settled submarket, cluster, vendor and district per site: the label carried on most days.
WITH carried AS (
    SELECT site_id, kind, label, count(DISTINCT day) AS days
    FROM (
        SELECT site_id, CAST(period_start AS DATE) AS day, 'submarket' AS kind, submarket AS label FROM contribution
        UNION ALL
        SELECT site_id, CAST(period_start AS DATE), 'cluster', "cluster" FROM contribution
        UNION ALL
        SELECT site_id, CAST(period_start AS DATE), 'vendor', vendor FROM contribution
    )
    WHERE label IS NOT NULL
    GROUP BY ALL
),
settled AS (
    SELECT * FROM carried
    QUALIFY row_number() OVER (PARTITION BY site_id, kind ORDER BY days DESC, label DESC) = 1
),
sites AS (
    SELECT site_id, CAST(min(period_start) AS DATE) AS first_day, CAST(max(period_start) AS DATE) AS last_day,
           count(DISTINCT "cluster") AS cluster_count
    FROM contribution GROUP BY site_id
),
lookup AS (
    SELECT submarket, regexp_replace(site_id, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS site_id,
           arg_max(regexp_replace(district, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), line) AS district
    FROM district_map WHERE district IS NOT NULL
    GROUP BY ALL
)
SELECT s.site_id, m.label AS submarket, c.label AS "cluster", v.label AS vendor,
       CASE WHEN m.label IN (SELECT submarket FROM district_map) THEN coalesce(l.district, '-') END AS district,
       s.first_day, s.last_day, s.cluster_count
FROM sites s
LEFT JOIN settled m ON m.site_id = s.site_id AND m.kind = 'submarket'
LEFT JOIN settled c ON c.site_id = s.site_id AND c.kind = 'cluster'
LEFT JOIN settled v ON v.site_id = s.site_id AND v.kind = 'vendor'
LEFT JOIN lookup l ON l.submarket = m.label AND l.site_id = s.site_id
