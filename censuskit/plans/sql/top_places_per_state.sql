-- The 5 most populous places of each state and year.
WITH r AS (
  SELECT state_abbr, year, name, logrecno, total_population,
         row_number() OVER (PARTITION BY state_abbr, year ORDER BY total_population DESC NULLS LAST, name, logrecno) AS rk
  FROM census_panel WHERE summary_level = 160
)
SELECT state_abbr, year, CAST(rk AS INTEGER) AS rank, name, logrecno, total_population FROM r WHERE rk <= 5
