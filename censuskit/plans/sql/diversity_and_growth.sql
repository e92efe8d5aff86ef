-- Shannon index per year (half-even, 2 decimals) and decade growth fraction (half away from zero, 2 decimals)
-- for states and for districts whose (state_abbr, name) has exactly three rows over all levels.
WITH names AS (
  SELECT state_abbr, name FROM census_panel GROUP BY state_abbr, name HAVING count(*) = 3
), units AS (
  SELECT * FROM census_panel WHERE summary_level = 40
  UNION ALL
  SELECT c.* FROM census_panel c SEMI JOIN names n ON c.state_abbr = n.state_abbr AND c.name = n.name
  WHERE c.summary_level = 500
), idx AS (
  SELECT state_abbr, summary_level, name, year, logrecno, total_population AS t,
    CASE WHEN total_population IS NOT NULL AND total_population <> 0
          AND white_population + black_population + american_indian_population + asian_population
              + native_hawaiian_population + other_race_population + two_or_more_races_population = total_population
    THEN round_even(0.0
      + CASE WHEN white_population > 0 THEN -(white_population / total_population) * ln(white_population / total_population) ELSE 0 END
      + CASE WHEN black_population > 0 THEN -(black_population / total_population) * ln(black_population / total_population) ELSE 0 END
      + CASE WHEN american_indian_population > 0 THEN -(american_indian_population / total_population) * ln(american_indian_population / total_population) ELSE 0 END
      + CASE WHEN asian_population > 0 THEN -(asian_population / total_population) * ln(asian_population / total_population) ELSE 0 END
      + CASE WHEN native_hawaiian_population > 0 THEN -(native_hawaiian_population / total_population) * ln(native_hawaiian_population / total_population) ELSE 0 END
      + CASE WHEN other_race_population > 0 THEN -(other_race_population / total_population) * ln(other_race_population / total_population) ELSE 0 END
      + CASE WHEN two_or_more_races_population > 0 THEN -(two_or_more_races_population / total_population) * ln(two_or_more_races_population / total_population) ELSE 0 END, 2)
    END AS d
  FROM units
), pick AS (
  SELECT state_abbr, summary_level, name, year, arg_min(d, logrecno) AS d, arg_min(t, logrecno) AS t
  FROM idx GROUP BY state_abbr, summary_level, name, year
), w AS (
  SELECT state_abbr, summary_level, name,
    max(d) FILTER (WHERE year = 2000) AS d_index_2000, max(d) FILTER (WHERE year = 2010) AS d_index_2010,
    max(d) FILTER (WHERE year = 2020) AS d_index_2020,
    CAST(max(t) FILTER (WHERE year = 2000) AS HUGEINT) AS t0, CAST(max(t) FILTER (WHERE year = 2010) AS HUGEINT) AS t1,
    CAST(max(t) FILTER (WHERE year = 2020) AS HUGEINT) AS t2
  FROM pick GROUP BY state_abbr, summary_level, name
)
SELECT state_abbr, summary_level, name, d_index_2000, d_index_2010, d_index_2020,
  CASE WHEN t0 <> 0 THEN CAST(sign(t1 - t0) * sign(t0) * (abs((t1 - t0) * 100) // abs(t0)
       + CASE WHEN 2 * (abs((t1 - t0) * 100) % abs(t0)) >= abs(t0) THEN 1 ELSE 0 END) AS DOUBLE) / 100 END AS growth_00_10,
  CASE WHEN t1 <> 0 THEN CAST(sign(t2 - t1) * sign(t1) * (abs((t2 - t1) * 100) // abs(t1)
       + CASE WHEN 2 * (abs((t2 - t1) * 100) % abs(t1)) >= abs(t1) THEN 1 ELSE 0 END) AS DOUBLE) / 100 END AS growth_10_20
FROM w
ORDER BY state_abbr, name, summary_level
