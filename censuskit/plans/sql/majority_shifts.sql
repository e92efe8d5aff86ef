-- District rows whose largest race group differs between 2000 and 2020, paired on (state_abbr, district).
WITH e AS (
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
)
SELECT a.district, a.state_abbr,
       a.unique_key AS unique_key_2000,
       a.year AS year_2000,
       a.logrecno AS logrecno_2000,
       a.summary_level AS summary_level_2000,
       a.county AS county_2000,
       a.name AS name_2000,
       a.total_population AS total_population_2000,
       a.white_population AS white_population_2000,
       a.black_population AS black_population_2000,
       a.american_indian_population AS american_indian_population_2000,
       a.asian_population AS asian_population_2000,
       a.native_hawaiian_population AS native_hawaiian_population_2000,
       a.other_race_population AS other_race_population_2000,
       a.two_or_more_races_population AS two_or_more_races_population_2000,
       a.total_adult_pop AS total_adult_pop_2000,
       a.region AS region_2000,
       a.metro_status AS metro_status_2000,
       a.majority_count AS majority_count_2000,
       a.majority_race AS majority_race_2000,
       a.minority_count AS minority_count_2000,
       a.minority_race AS minority_race_2000,
       b.unique_key AS unique_key_2020,
       b.year AS year_2020,
       b.logrecno AS logrecno_2020,
       b.summary_level AS summary_level_2020,
       b.county AS county_2020,
       b.name AS name_2020,
       b.total_population AS total_population_2020,
       b.white_population AS white_population_2020,
       b.black_population AS black_population_2020,
       b.american_indian_population AS american_indian_population_2020,
       b.asian_population AS asian_population_2020,
       b.native_hawaiian_population AS native_hawaiian_population_2020,
       b.other_race_population AS other_race_population_2020,
       b.two_or_more_races_population AS two_or_more_races_population_2020,
       b.total_adult_pop AS total_adult_pop_2020,
       b.region AS region_2020,
       b.metro_status AS metro_status_2020,
       b.majority_count AS majority_count_2020,
       b.majority_race AS majority_race_2020,
       b.minority_count AS minority_count_2020,
       b.minority_race AS minority_race_2020
FROM e a JOIN e b ON a.state_abbr = b.state_abbr AND a.district = b.district
WHERE a.year = 2000 AND b.year = 2020
  AND a.majority_race IS NOT NULL AND b.majority_race IS NOT NULL AND a.majority_race <> b.majority_race
ORDER BY b.total_population DESC NULLS LAST, a.unique_key NULLS LAST, b.unique_key NULLS LAST
