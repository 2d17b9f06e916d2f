-- Freshness of the contribution feed as of 2025-04-01 00:00:00 with a 7-day window.
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE period_start >= TIMESTAMP '2025-03-25 00:00:00') AS recent_rows,
       min(period_start) AS earliest, max(period_start) AS latest
FROM contribution
