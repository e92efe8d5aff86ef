-- Total and per-race population per region and year from state rows.
SELECT year, region,
       CAST(sum(total_population) AS BIGINT) AS total_population,
       CAST(sum(white_population) AS BIGINT) AS white_population,
       CAST(sum(black_population) AS BIGINT) AS black_population,
       CAST(sum(american_indian_population) AS BIGINT) AS american_indian_population,
       CAST(sum(asian_population) AS BIGINT) AS asian_population,
       CAST(sum(native_hawaiian_population) AS BIGINT) AS native_hawaiian_population,
       CAST(sum(other_race_population) AS BIGINT) AS other_race_population,
       CAST(sum(two_or_more_races_population) AS BIGINT) AS two_or_more_races_population
FROM census_panel
WHERE summary_level = 40
GROUP BY year, region
