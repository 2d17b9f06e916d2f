-- Target panel of the latest week.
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
overall AS (
    SELECT week,
           max(index_green) FILTER (WHERE series = 'CQI2025') AS cqi_green,
           max(index_yellow) FILTER (WHERE series = 'CQI2025') AS cqi_yellow,
           max(index_yoy) FILTER (WHERE series = 'CQI2025') AS cqi_yoy,
           max(index_green) FILTER (WHERE series = 'CQG2025') AS cqg_green,
           max(index_yellow) FILTER (WHERE series = 'CQG2025') AS cqg_yellow,
           max(index_yoy) FILTER (WHERE series = 'CQG2025') AS cqg_yoy
    FROM weekly WHERE series IN ('CQI2025', 'CQG2025') GROUP BY week
)
SELECT week, (CASE WHEN isfinite(nullif(cqg_green, 0.0)) AND abs(nullif(cqg_green, 0.0)) * 100.0 < 1e15 THEN floor((nullif(cqg_green, 0.0)) * 100.0 + 0.5) / 100.0 ELSE (nullif(cqg_green, 0.0)) END) AS green_target, (CASE WHEN isfinite(nullif(cqi_yellow, 0.0)) AND abs(nullif(cqi_yellow, 0.0)) * 100.0 < 1e15 THEN floor((nullif(cqi_yellow, 0.0)) * 100.0 + 0.5) / 100.0 ELSE (nullif(cqi_yellow, 0.0)) END) AS yellow_target,
       (CASE WHEN isfinite(nullif(cqi_yoy, 0.0)) AND abs(nullif(cqi_yoy, 0.0)) * 100.0 < 1e15 THEN floor((nullif(cqi_yoy, 0.0)) * 100.0 + 0.5) / 100.0 ELSE (nullif(cqi_yoy, 0.0)) END) AS yoy_target, (CASE WHEN isfinite(nullif(cqi_green, 0.0)) AND abs(nullif(cqi_green, 0.0)) * 100.0 < 1e15 THEN floor((nullif(cqi_green, 0.0)) * 100.0 + 0.5) / 100.0 ELSE (nullif(cqi_green, 0.0)) END) AS latest_score
FROM overall ORDER BY week DESC LIMIT 1
