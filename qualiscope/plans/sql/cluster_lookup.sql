-- Trimmed, usable cluster mapping lines.
WITH clusters AS (
    SELECT * FROM (
        SELECT regexp_replace(submarket, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS submarket,
               regexp_replace("cluster", '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS "cluster"
        FROM cluster_map
    ) WHERE submarket IS NOT NULL AND submarket <> '' AND "cluster" IS NOT NULL AND "cluster" <> ''
)
SELECT * FROM clusters
