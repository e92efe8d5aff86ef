-- District rows per year by largest race group.
WITH d AS (
  SELECT year, white_population AS w, black_population AS b, american_indian_population AS ai, asian_population AS a,
         native_hawaiian_population AS nh, other_race_population AS o, two_or_more_races_population AS t,
         greatest(white_population, black_population, american_indian_population, asian_population,
                  native_hawaiian_population, other_race_population, two_or_more_races_population) AS m
  FROM census_panel WHERE summary_level = 500 AND district IS NOT NULL
)
SELECT year,
  CASE WHEN w = m THEN 'white' WHEN b = m THEN 'black' WHEN ai = m THEN 'american_indian' WHEN a = m THEN 'asian'
       WHEN nh = m THEN 'native_hawaiian' WHEN o = m THEN 'other_race' WHEN t = m THEN 'two_or_more_races' END AS majority_race,
  count(*) AS n
FROM d GROUP BY ALL
