-- Summary statistics of population and growth rate over the place growth rows.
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
)
SELECT 'total_population' AS measure, count(total_population) AS count, avg(total_population) AS mean,
       stddev_samp(total_population) AS stddev, CAST(min(total_population) AS DOUBLE) AS min,
       quantile_cont(total_population, 0.25) AS p25, quantile_cont(total_population, 0.5) AS p50,
       quantile_cont(total_population, 0.75) AS p75, CAST(max(total_population) AS DOUBLE) AS max
FROM pg
UNION ALL
SELECT 'growth_rate', count(growth_rate), avg(growth_rate), stddev_samp(growth_rate), min(growth_rate),
       quantile_cont(growth_rate, 0.25), quantile_cont(growth_rate, 0.5), quantile_cont(growth_rate, 0.75), max(growth_rate)
FROM pg
