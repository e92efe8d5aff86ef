-- 2000-2020 growth of places by metro status (2020 rows, one per place).
WITH p AS (SELECT * FROM census_panel WHERE summary_level = 160),
u AS (
  SELECT state_abbr, name,
         max(total_population) FILTER (WHERE year = 2000) AS total_population_2000,
         max(total_population) FILTER (WHERE year = 2020) AS total_population_2020
  FROM p GROUP BY state_abbr, name
  HAVING count_if(year = 2000) = 1 AND count_if(year = 2020) = 1
), pg AS (
  SELECT p.*, total_population_2000, total_population_2020,
         CASE WHEN total_population_2000 > 0 AND total_population_2020 IS NOT NULL
              THEN CAST(total_population_2020 - total_population_2000 AS DOUBLE) / total_population_2000 * 100 END AS growth_rate
  FROM p JOIN u ON p.state_abbr = u.state_abbr AND p.name = u.name
), r AS (SELECT * FROM pg WHERE year = 2020)
SELECT metro_status, count(*) AS places, avg(growth_rate) AS mean_growth, median(growth_rate) AS median_growth,
       CASE WHEN sum(total_population_2000) FILTER (WHERE growth_rate IS NOT NULL) <> 0
            THEN CAST(sum(total_population_2020) FILTER (WHERE growth_rate IS NOT NULL)
                      - sum(total_population_2000) FILTER (WHERE growth_rate IS NOT NULL) AS DOUBLE)
                 / CAST(sum(total_population_2000) FILTER (WHERE growth_rate IS NOT NULL) AS DOUBLE) * 100 END AS aggregate_growth
FROM r GROUP BY metro_status
