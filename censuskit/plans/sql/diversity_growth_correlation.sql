-- Correlation across districts of the 2000-2020 change in Shannon diversity and in population.
WITH d AS (
  SELECT state_abbr, name, year, total_population AS t,
    CASE WHEN total_population IS NOT NULL AND total_population <> 0
          AND white_population IS NOT NULL AND black_population IS NOT NULL AND american_indian_population IS NOT NULL
          AND asian_population IS NOT NULL AND native_hawaiian_population IS NOT NULL
          AND other_race_population IS NOT NULL AND two_or_more_races_population IS NOT NULL
    THEN 0.0
      + CASE WHEN white_population > 0 THEN -(white_population / total_population) * ln(white_population / total_population) ELSE 0 END
      + CASE WHEN black_population > 0 THEN -(black_population / total_population) * ln(black_population / total_population) ELSE 0 END
      + CASE WHEN american_indian_population > 0 THEN -(american_indian_population / total_population) * ln(american_indian_population / total_population) ELSE 0 END
      + CASE WHEN asian_population > 0 THEN -(asian_population / total_population) * ln(asian_population / total_population) ELSE 0 END
      + CASE WHEN native_hawaiian_population > 0 THEN -(native_hawaiian_population / total_population) * ln(native_hawaiian_population / total_population) ELSE 0 END
      + CASE WHEN other_race_population > 0 THEN -(other_race_population / total_population) * ln(other_race_population / total_population) ELSE 0 END
      + CASE WHEN two_or_more_races_population > 0 THEN -(two_or_more_races_population / total_population) * ln(two_or_more_races_population / total_population) ELSE 0 END
    END AS h
  FROM census_panel WHERE summary_level = 500
), w AS (
  SELECT state_abbr, name,
         max(h) FILTER (WHERE year = 2020) - max(h) FILTER (WHERE year = 2000) AS x,
         CASE WHEN max(t) FILTER (WHERE year = 2000) <> 0
              THEN CAST(max(t) FILTER (WHERE year = 2020) - max(t) FILTER (WHERE year = 2000) AS DOUBLE)
                   / max(t) FILTER (WHERE year = 2000) END AS y
  FROM d GROUP BY state_abbr, name
  HAVING count_if(year = 2000) = 1 AND count_if(year = 2020) = 1
), xy AS (SELECT x, y FROM w WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT count(*) AS units,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS r
FROM xy
