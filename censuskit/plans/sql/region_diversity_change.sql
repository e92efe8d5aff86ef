-- Diversity of each region's summed race counts in 2000 and 2020, and its change.
WITH s AS (
  SELECT region, year,
    sum(white_population) AS r1, sum(black_population) AS r2, sum(american_indian_population) AS r3,
    sum(asian_population) AS r4, sum(native_hawaiian_population) AS r5, sum(other_race_population) AS r6,
    sum(two_or_more_races_population) AS r7
  FROM census_panel WHERE summary_level = 40 AND region IS NOT NULL GROUP BY region, year
), t AS (
  SELECT *, CAST(coalesce(r1, 0) + coalesce(r2, 0) + coalesce(r3, 0) + coalesce(r4, 0) + coalesce(r5, 0)
                 + coalesce(r6, 0) + coalesce(r7, 0) AS DOUBLE) AS tot FROM s
), d AS (
  SELECT region, year,
    CASE WHEN tot <> 0 THEN 0.0
      + CASE WHEN r1 > 0 THEN -(r1 / tot) * ln(r1 / tot) ELSE 0 END
      + CASE WHEN r2 > 0 THEN -(r2 / tot) * ln(r2 / tot) ELSE 0 END
      + CASE WHEN r3 > 0 THEN -(r3 / tot) * ln(r3 / tot) ELSE 0 END
      + CASE WHEN r4 > 0 THEN -(r4 / tot) * ln(r4 / tot) ELSE 0 END
      + CASE WHEN r5 > 0 THEN -(r5 / tot) * ln(r5 / tot) ELSE 0 END
      + CASE WHEN r6 > 0 THEN -(r6 / tot) * ln(r6 / tot) ELSE 0 END
      + CASE WHEN r7 > 0 THEN -(r7 / tot) * ln(r7 / tot) ELSE 0 END END AS h
  FROM t
), w AS (
  SELECT region, max(h) FILTER (WHERE year = 2000) AS d_index_2000, max(h) FILTER (WHERE year = 2020) AS d_index_2020
  FROM d GROUP BY region
)
SELECT region, d_index_2000, d_index_2020, d_index_2020 - d_index_2000 AS change FROM w
