-- Distinct submarkets and clusters of the contribution feed.
SELECT DISTINCT 'submarket' AS dimension, submarket AS value FROM contribution WHERE submarket IS NOT NULL
UNION ALL
SELECT DISTINCT 'cluster' AS dimension, "cluster" AS value FROM contribution WHERE "cluster" IS NOT NULL
