-- District of every observed site within its submarket.
WITH lookup AS (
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
files AS (SELECT DISTINCT submarket FROM district_map),
sites AS (SELECT DISTINCT site_id, submarket FROM contribution WHERE submarket IS NOT NULL)
SELECT s.site_id, s.submarket,
       CASE WHEN f.submarket IS NULL THEN NULL ELSE coalesce(l.district, '-') END AS district,
       f.submarket IS NOT NULL AS has_map
FROM sites s
LEFT JOIN lookup l ON l.submarket = s.submarket AND l.site_id = s.site_id
LEFT JOIN files f ON f.submarket = s.submarket
