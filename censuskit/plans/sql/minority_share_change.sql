-- Percent of each region outside the White group in 2000 and 2020, and the change in points.
WITH s AS (
  SELECT region, year, sum(white_population) AS white, sum(total_population) AS total
  FROM census_panel WHERE summary_level = 40 AND region IS NOT NULL GROUP BY region, year
), w AS (
  SELECT region,
    max(CASE WHEN total <> 0 THEN (1 - CAST(white AS DOUBLE) / CAST(total AS DOUBLE)) * 100 END) FILTER (WHERE year = 2000) AS share_2000,
    max(CASE WHEN total <> 0 THEN (1 - CAST(white AS DOUBLE) / CAST(total AS DOUBLE)) * 100 END) FILTER (WHERE year = 2020) AS share_2020
  FROM s GROUP BY region
)
SELECT region, share_2000, share_2020, share_2020 - share_2000 AS change FROM w
