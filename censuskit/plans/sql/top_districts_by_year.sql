-- The 15 most populous districts of each year; repeated rows collapse to their maximum.
WITH g AS (
  SELECT state_abbr, name, district, year, max(total_population) AS total_population
  FROM census_panel WHERE summary_level = 500 GROUP BY state_abbr, name, district, year
), r AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY total_population DESC NULLS LAST, state_abbr,
                                district NULLS LAST, name) AS rk
  FROM g
)
SELECT state_abbr, year, name, district, total_population FROM r WHERE rk <= 15
