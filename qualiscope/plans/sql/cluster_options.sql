-- Mapped clusters of each observed submarket, or every observed cluster when unmapped.
WITH clusters AS (
    SELECT * FROM (
        SELECT regexp_replace(submarket, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS submarket,
               regexp_replace("cluster", '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS "cluster"
        FROM cluster_map
    ) WHERE submarket IS NOT NULL AND submarket <> '' AND "cluster" IS NOT NULL AND "cluster" <> ''
),
subs AS (SELECT DISTINCT submarket FROM contribution WHERE submarket IS NOT NULL),
seen AS (SELECT DISTINCT "cluster" FROM contribution WHERE "cluster" IS NOT NULL)
SELECT DISTINCT s.submarket, c."cluster", true AS mapped FROM subs s JOIN clusters c ON c.submarket = s.submarket
UNION ALL
SELECT s.submarket, k."cluster", false AS mapped
FROM subs s CROSS JOIN seen k
WHERE s.submarket NOT IN (SELECT submarket FROM clusters)
