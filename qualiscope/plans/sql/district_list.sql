-- Districts offered per submarket.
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
files AS (SELECT DISTINCT submarket FROM district_map)
SELECT DISTINCT submarket, district FROM lookup
