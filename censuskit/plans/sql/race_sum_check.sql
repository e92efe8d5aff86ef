-- Panel rows whose seven race counts do not add up to the total (null-safe comparison).
WITH s AS (
  SELECT *, white_population + black_population + american_indian_population + asian_population
            + native_hawaiian_population + other_race_population + two_or_more_races_population AS races_sum
  FROM census_panel
)
SELECT unique_key, year, state_abbr, summary_level, name, total_population, CAST(races_sum AS BIGINT) AS races_sum,
       CAST(total_population - races_sum AS BIGINT) AS difference
FROM s WHERE races_sum IS DISTINCT FROM total_population
