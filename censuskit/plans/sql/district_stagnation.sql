-- Districts (state_abbr, name) once in each census year with their changes and stagnation flags (threshold 2).
WITH w AS (
  SELECT state_abbr, name,
         max(total_population) FILTER (WHERE year = 2000) AS total_population_2000,
         max(total_population) FILTER (WHERE year = 2010) AS total_population_2010,
         max(total_population) FILTER (WHERE year = 2020) AS total_population_2020
  FROM census_panel WHERE summary_level = 500 GROUP BY state_abbr, name
  HAVING count_if(year = 2000) = 1 AND count_if(year = 2010) = 1 AND count_if(year = 2020) = 1
), c AS (
  SELECT *, state_abbr || '-' || name AS distinct_id,
         CASE WHEN total_population_2000 <> 0 THEN CAST(total_population_2010 - total_population_2000 AS DOUBLE) / total_population_2000 * 100 END AS pop_chg_00_10,
         CASE WHEN total_population_2010 <> 0 THEN CAST(total_population_2020 - total_population_2010 AS DOUBLE) / total_population_2010 * 100 END AS pop_chg_10_20,
         CASE WHEN total_population_2000 <> 0 THEN CAST(total_population_2020 - total_population_2000 AS DOUBLE) / total_population_2000 * 100 END AS pop_chg_overall
  FROM w
)
SELECT state_abbr, name, total_population_2000, total_population_2010, total_population_2020, distinct_id,
       pop_chg_00_10, pop_chg_10_20, pop_chg_overall,
       coalesce(abs(pop_chg_00_10) < 2, false) AS pop_stgn_00_10,
       coalesce(abs(pop_chg_10_20) < 2, false) AS pop_stgn_10_20,
       coalesce(abs(pop_chg_overall) < 2, false) AS pop_stgn_overall
FROM c
