-- Level-3 weekly targets of the 12 weeks before the newest target week, onward.
SELECT week, strftime(week, '%Y') || '-W' || lpad(CAST(CAST(floor((dayofyear(week) + 6 - dayofweek(week)) / 7) AS INTEGER) AS VARCHAR), 2, '0') AS week_label,
       reporting_level, reporting_key, metric, index_metric,
       CASE WHEN index_metric IS NULL OR index_metric = '' THEN metric ELSE index_metric END AS series, scorecard,
       raw_green, raw_yellow, raw_yoy, index_green, index_yellow, index_yoy,
       CASE WHEN len(string_split(reporting_key, ',')) >= 3 THEN string_split(reporting_key, ',')[1] END AS region,
       CASE WHEN len(string_split(reporting_key, ',')) >= 3 THEN string_split(reporting_key, ',')[2] END AS area,
       CASE WHEN len(string_split(reporting_key, ',')) >= 3 THEN string_split(reporting_key, ',')[3] END AS submarket
FROM targets
WHERE reporting_level = 3
  AND week >= (SELECT max(week) FROM targets WHERE reporting_level = 3) - INTERVAL 84 DAY
