-- National totals, a least-squares 2030 row (exact, half to even) and percent growth (half-even, 2 decimals, exact).
WITH yearly AS (
  SELECT year, CAST(sum(total_population) AS BIGINT) AS total_population
  FROM census_panel WHERE summary_level = 40 GROUP BY year
), sums AS (
  SELECT count(total_population) AS n0,
         min(year) FILTER (WHERE total_population IS NOT NULL) AS x0,
         max(year) FILTER (WHERE total_population IS NOT NULL) AS x1,
         CAST(count(total_population) AS HUGEINT) AS n,
         CAST(coalesce(sum(year - 2030) FILTER (WHERE total_population IS NOT NULL), 0) AS HUGEINT) AS sx,
         CAST(sum(total_population) AS HUGEINT) AS sy,
         CAST(coalesce(sum((year - 2030) * (year - 2030)) FILTER (WHERE total_population IS NOT NULL), 0) AS HUGEINT) AS sxx,
         CAST(sum(CAST(year - 2030 AS HUGEINT) * total_population) AS HUGEINT) AS sxy
  FROM yearly
), line AS (
  SELECT x0, x1, sy * sxx - sx * sxy AS num, n * sxx - sx * sx AS den FROM sums
), series AS (
  SELECT * FROM yearly
  UNION ALL
  SELECT 2030, CASE WHEN x0 < x1 THEN CAST(sign(num) * sign(den) * (abs(num) // abs(den)
       + CASE WHEN 2 * (abs(num) % abs(den)) > abs(den)
                OR (2 * (abs(num) % abs(den)) = abs(den) AND (abs(num) // abs(den)) % 2 = 1) THEN 1 ELSE 0 END) AS BIGINT) END
  FROM line
), prev AS (
  SELECT year, total_population, lag(total_population) OVER (ORDER BY year) AS prev_population FROM series
), parts AS (
  SELECT *, CAST(total_population - prev_population AS HUGEINT) * 10000 AS n, CAST(prev_population AS HUGEINT) AS d FROM prev
)
SELECT year, total_population, prev_population,
       CASE WHEN d <> 0 THEN CAST(sign(n) * sign(d) * (abs(n) // abs(d)
            + CASE WHEN 2 * (abs(n) % abs(d)) > abs(d)
                     OR (2 * (abs(n) % abs(d)) = abs(d) AND (abs(n) // abs(d)) % 2 = 1) THEN 1 ELSE 0 END)
            AS DOUBLE) / 100 END AS percent_growth
FROM parts
ORDER BY year
