-- Count and percent share of each race per district and year (years with a repeated district left out).
WITH d AS (
  SELECT * FROM census_panel WHERE summary_level = 500 AND district IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY state_abbr, district, year) = 1
), r(race) AS (
  VALUES ('white'), ('black'), ('american_indian'), ('asian'), ('native_hawaiian'), ('other_race'), ('two_or_more_races')
), l AS (
  SELECT state_abbr, district, year, total_population, race,
    CASE race WHEN 'white' THEN white_population WHEN 'black' THEN black_population
      WHEN 'american_indian' THEN american_indian_population WHEN 'asian' THEN asian_population
      WHEN 'native_hawaiian' THEN native_hawaiian_population WHEN 'other_race' THEN other_race_population
      WHEN 'two_or_more_races' THEN two_or_more_races_population END AS population
  FROM d CROSS JOIN r
)
SELECT state_abbr, district, year, race, population,
       CASE WHEN total_population <> 0 THEN CAST(population AS DOUBLE) / CAST(total_population AS DOUBLE) * 100 END AS share
FROM l
