WITH days AS (
    SELECT reporting_level, reporting_key, metric, period_start AS day,
           max(CASE WHEN actual < yellow AND NOT isnan(actual) AND NOT isnan(yellow) THEN (yellow - actual) * 100 END) AS gap
    FROM index_status
    WHERE period_end = period_start
    GROUP BY ALL
), dated AS (
    SELECT *, max(day) OVER (PARTITION BY reporting_level, reporting_key, metric) AS newest FROM days
), numbered AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY reporting_level, reporting_key, metric ORDER BY day) AS INTEGER) AS run
    FROM dated
    WHERE gap IS NOT NULL
)
SELECT reporting_level, reporting_key, metric, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
       max(gap) AS worst_gap, max(day) = newest AS ongoing
FROM numbered
GROUP BY reporting_level, reporting_key, metric, run, newest
