-- Total population per region and year from state rows.
SELECT year, region, CAST(sum(total_population) AS BIGINT) AS total_population
FROM census_panel
WHERE summary_level = 40
GROUP BY year, region
ORDER BY region NULLS FIRST, year
