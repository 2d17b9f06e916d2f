-- Daily market-level overall index for the 90 days before 2025-04-01.
SELECT period_end AS day, coalesce(split_part(reporting_key, ',', 2), '') AS market,
       actual * 100.0 AS cqx, green * 100.0 AS green, yellow * 100.0 AS yellow,
       CASE WHEN color = 'GREEN' THEN 'DARKGREEN' WHEN color = 'LIGHTGREEN' THEN 'LIGHTGREEN'
            WHEN color = 'YELLOW' THEN 'YELLOW' ELSE 'RED' END AS color
FROM index_status
WHERE period_end = period_start AND period_end >= DATE '2025-01-01' AND reporting_level = 2 AND metric = 'CQI2025'
