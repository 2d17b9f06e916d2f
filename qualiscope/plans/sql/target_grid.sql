-- Series x week grid of the six targets.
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
)
SELECT s.series, w.week, v.raw_green, v.raw_yellow, v.raw_yoy, v.index_green, v.index_yellow, v.index_yoy
FROM (SELECT DISTINCT series FROM weekly) s CROSS JOIN (SELECT DISTINCT week FROM weekly) w
LEFT JOIN (
    SELECT series, week, max(raw_green) AS raw_green, max(raw_yellow) AS raw_yellow, max(raw_yoy) AS raw_yoy,
           max(index_green) AS index_green, max(index_yellow) AS index_yellow, max(index_yoy) AS index_yoy
    FROM weekly GROUP BY ALL
) v ON v.series = s.series AND v.week = w.week
