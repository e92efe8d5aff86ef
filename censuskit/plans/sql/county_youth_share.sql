-- Under-18 share of each county row and its change since the county's previous row.
WITH c AS (
  SELECT year, state_abbr, name, total_population, total_adult_pop, logrecno,
         CASE WHEN total_population <> 0
              THEN (1 - CAST(total_adult_pop AS DOUBLE) / CAST(total_population AS DOUBLE)) * 100 END AS youth_percentage
  FROM census_panel WHERE summary_level = 50
)
SELECT year, state_abbr, name, total_population, total_adult_pop, youth_percentage,
       youth_percentage - lag(youth_percentage) OVER (PARTITION BY state_abbr, name ORDER BY year, logrecno)
         AS change_in_percentage
FROM c
