-- District rows with their largest and smallest race group (first column wins ties).
WITH d AS (
  SELECT *,
    greatest(white_population, black_population, american_indian_population, asian_population,
             native_hawaiian_population, other_race_population, two_or_more_races_population) AS majority_count,
    least(white_population, black_population, american_indian_population, asian_population,
          native_hawaiian_population, other_race_population, two_or_more_races_population) AS minority_count
  FROM census_panel WHERE summary_level = 500 AND district IS NOT NULL
)
SELECT unique_key, year, state_abbr, logrecno, summary_level, county, name, district, total_population,
  white_population, black_population, american_indian_population, asian_population, native_hawaiian_population,
  other_race_population, two_or_more_races_population, total_adult_pop, region, metro_status,
  majority_count,
  CASE WHEN white_population = majority_count THEN 'white' WHEN black_population = majority_count THEN 'black'
       WHEN american_indian_population = majority_count THEN 'american_indian' WHEN asian_population = majority_count THEN 'asian'
       WHEN native_hawaiian_population = majority_count THEN 'native_hawaiian' WHEN other_race_population = majority_count THEN 'other_race'
       WHEN two_or_more_races_population = majority_count THEN 'two_or_more_races' END AS majority_race,
  minority_count,
  CASE WHEN white_population = minority_count THEN 'white' WHEN black_population = minority_count THEN 'black'
       WHEN american_indian_population = minority_count THEN 'american_indian' WHEN asian_population = minority_count THEN 'asian'
       WHEN native_hawaiian_population = minority_count THEN 'native_hawaiian' WHEN other_race_population = minority_count THEN 'other_race'
       WHEN two_or_more_races_population = minority_count THEN 'two_or_more_races' END AS minority_race
FROM d
