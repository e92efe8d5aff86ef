-- Race with the largest 2000-2020 gain per district with one row in each of those years.
WITH w AS (
  SELECT state_abbr, district,
    max(white_population) FILTER (WHERE year = 2020) - max(white_population) FILTER (WHERE year = 2000) AS g1,
    max(black_population) FILTER (WHERE year = 2020) - max(black_population) FILTER (WHERE year = 2000) AS g2,
    max(american_indian_population) FILTER (WHERE year = 2020) - max(american_indian_population) FILTER (WHERE year = 2000) AS g3,
    max(asian_population) FILTER (WHERE year = 2020) - max(asian_population) FILTER (WHERE year = 2000) AS g4,
    max(native_hawaiian_population) FILTER (WHERE year = 2020) - max(native_hawaiian_population) FILTER (WHERE year = 2000) AS g5,
    max(other_race_population) FILTER (WHERE year = 2020) - max(other_race_population) FILTER (WHERE year = 2000) AS g6,
    max(two_or_more_races_population) FILTER (WHERE year = 2020) - max(two_or_more_races_population) FILTER (WHERE year = 2000) AS g7
  FROM census_panel WHERE summary_level = 500 AND district IS NOT NULL
  GROUP BY state_abbr, district
  HAVING count_if(year = 2000) = 1 AND count_if(year = 2020) = 1
), m AS (SELECT *, greatest(g1, g2, g3, g4, g5, g6, g7) AS gain FROM w)
SELECT state_abbr, district,
  CASE WHEN g1 = gain THEN 'white' WHEN g2 = gain THEN 'black' WHEN g3 = gain THEN 'american_indian'
       WHEN g4 = gain THEN 'asian' WHEN g5 = gain THEN 'native_hawaiian' WHEN g6 = gain THEN 'other_race'
       WHEN g7 = gain THEN 'two_or_more_races' END AS race,
  gain
FROM m
