-- Frequencies of region and metro status values, null counted apart.
SELECT 'region' AS "column", region AS value, count(*) AS n FROM census_panel GROUP BY region
UNION ALL
SELECT 'metro_status', metro_status, count(*) FROM census_panel GROUP BY metro_status
