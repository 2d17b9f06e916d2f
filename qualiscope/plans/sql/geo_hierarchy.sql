-- Region, area and submarket from level-3 target keys.
SELECT DISTINCT string_split(reporting_key, ',')[1] AS region, string_split(reporting_key, ',')[2] AS area,
       string_split(reporting_key, ',')[3] AS submarket
FROM targets WHERE reporting_level = 3 AND len(string_split(reporting_key, ',')) >= 3
