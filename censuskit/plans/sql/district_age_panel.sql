-- District rows of units (state_abbr, name) with exactly one row in each census year.
WITH d AS (SELECT * FROM census_panel WHERE summary_level = 500),
ok AS (
  SELECT state_abbr, name FROM d GROUP BY state_abbr, name
  HAVING count(*) = 3 AND count_if(year = 2000) = 1 AND count_if(year = 2010) = 1 AND count_if(year = 2020) = 1
)
SELECT year, d.name, d.state_abbr, district, total_population, total_adult_pop,
       total_population - total_adult_pop AS total_youth_population
FROM d JOIN ok ON d.state_abbr = ok.state_abbr AND d.name = ok.name
