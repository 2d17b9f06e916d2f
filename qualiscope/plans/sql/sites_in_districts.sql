-- Contribution rows of the sites in six districts of one submarket; every row when none matches.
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
chosen AS (
    SELECT site_id
    FROM lookup
    WHERE submarket = 'Calder Harbor Metro'
      AND district IN ('Airport', 'Eastfield', 'Old Town', 'Uptown', 'Vila Açoreira', 'Westpark')
)
SELECT c.*
FROM contribution c
WHERE c.site_id IN (SELECT site_id FROM chosen) OR (SELECT count(*) FROM chosen) = 0
