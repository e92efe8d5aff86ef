-- National total per year from state rows.
SELECT year, CAST(sum(total_population) AS BIGINT) AS total_population
FROM census_panel
WHERE summary_level = 40
GROUP BY year
ORDER BY year
