-- First non-overall target series of each submarket.
WITH weekly AS (
    SELECT week, strftime(week, '%Y') || '-W' || lpad(CAST(CAST(floor((dayofyear(week) + 6 - dayofweek(week)) / 7) AS INTEGER) AS VARCHAR), 2, '0') AS week_label,
       reporting_level, reporting_key, metric, index_metric,
       CASE WHEN index_metric IS NULL OR index_metric = '' THEN metric ELSE index_metric END AS series, scorecard,
       raw_green, raw_yellow, raw_yoy, index_green, index_yellow, index_yoy,
       CASE WHEN len(string_split(reporting_key, ',')) >= 3 THEN string_split(reporting_key, ',')[1] END AS region,
       CASE WHEN len(string_split(reporting_key, ',')) >= 3 THEN string_split(reporting_key, ',')[2] END AS area,
       CASE WHEN len(string_split(reporting_key, ',')) >= 3 THEN string_split(reporting_key, ',')[3] END AS submarket
    FROM targets
    WHERE reporting_level = 3 AND week >= DATE '2025-01-07' AND week <= DATE '2025-04-01'
),
defaults AS (
    SELECT c.submarket, f.series, c.series_count
    FROM (SELECT submarket, count(DISTINCT series) AS series_count FROM weekly GROUP BY submarket) c
    LEFT JOIN (
        SELECT submarket, arg_min(series, (week, index_metric IS NULL, index_metric, metric)) AS series
        FROM weekly WHERE series NOT IN ('CQI2025', 'CQG2025') GROUP BY submarket
    ) f ON f.submarket IS NOT DISTINCT FROM c.submarket
)
SELECT * FROM defaults
