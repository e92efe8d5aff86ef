-- Districts (state_abbr, name, district) present once in 2000, with yearly totals and unrounded growth.
WITH d AS (SELECT * FROM census_panel WHERE summary_level = 500 AND district IS NOT NULL),
w AS (
  SELECT state_abbr, name, district,
         max(total_population) FILTER (WHERE year = 2000) AS total_population_2000,
         max(total_population) FILTER (WHERE year = 2010) AS total_population_2010,
         max(total_population) FILTER (WHERE year = 2020) AS total_population_2020
  FROM d GROUP BY state_abbr, name, district
  HAVING count_if(year = 2000) = 1 AND count_if(year = 2010) <= 1 AND count_if(year = 2020) <= 1
)
SELECT state_abbr, name, district, total_population_2000, total_population_2010, total_population_2020,
       CASE WHEN total_population_2000 > 0 AND total_population_2010 IS NOT NULL
            THEN CAST(total_population_2010 - total_population_2000 AS DOUBLE) / total_population_2000 * 100 END
         AS growth_rate_2000_2010,
       CASE WHEN total_population_2010 > 0 AND total_population_2020 IS NOT NULL
            THEN CAST(total_population_2020 - total_population_2010 AS DOUBLE) / total_population_2010 * 100 END
         AS growth_rate_2010_2020
FROM w
