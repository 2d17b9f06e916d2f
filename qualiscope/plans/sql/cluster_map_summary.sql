-- Each submarket's sorted clusters with overall counts.
WITH clusters AS (
    SELECT * FROM (
        SELECT regexp_replace(submarket, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS submarket,
               regexp_replace("cluster", '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS "cluster"
        FROM cluster_map
    ) WHERE submarket IS NOT NULL AND submarket <> '' AND "cluster" IS NOT NULL AND "cluster" <> ''
)
SELECT submarket, list_sort(list("cluster")) AS clusters, count(*) AS cluster_count,
       (SELECT count(DISTINCT submarket) FROM clusters) AS total_submarkets,
       (SELECT count(*) FROM clusters) AS total_mappings
FROM clusters GROUP BY submarket
