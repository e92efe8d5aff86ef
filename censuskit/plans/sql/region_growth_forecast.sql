-- Regional totals per year, mean decade growth and the 2030 projection from it.
WITH w AS (
  SELECT region,
         CAST(sum(total_population) FILTER (WHERE year = 2000) AS BIGINT) AS population_2000,
         CAST(sum(total_population) FILTER (WHERE year = 2010) AS BIGINT) AS population_2010,
         CAST(sum(total_population) FILTER (WHERE year = 2020) AS BIGINT) AS population_2020
  FROM census_panel
  WHERE summary_level = 40 AND year IS NOT NULL AND region IS NOT NULL AND total_population IS NOT NULL
  GROUP BY region
), g AS (
  SELECT *, (CASE WHEN population_2000 <> 0 THEN CAST(population_2010 - population_2000 AS DOUBLE) / population_2000 END
           + CASE WHEN population_2010 <> 0 THEN CAST(population_2020 - population_2010 AS DOUBLE) / population_2010 END) / 2 AS avg_growth_rate
  FROM w
)
SELECT region, population_2000, population_2010, population_2020,
       CAST(population_2020 AS DOUBLE) * (1 + avg_growth_rate) AS prediction_2030, avg_growth_rate
FROM g
