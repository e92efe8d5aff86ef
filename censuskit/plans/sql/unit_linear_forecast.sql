-- Least-squares 2030 projection per (state_abbr, summary_level, name), rounded half to even exactly:
-- with x = year - 2030 the value at 2030 is (Sy*Sxx - Sx*Sxy) / (n*Sxx - Sx^2).
WITH s AS (
  SELECT state_abbr, summary_level, name, count(total_population) AS points,
         min(year) FILTER (WHERE total_population IS NOT NULL) AS x0,
         max(year) FILTER (WHERE total_population IS NOT NULL) AS x1,
         CAST(count(total_population) AS HUGEINT) AS n,
         CAST(coalesce(sum(year - 2030) FILTER (WHERE total_population IS NOT NULL), 0) AS HUGEINT) AS sx,
         CAST(sum(total_population) AS HUGEINT) AS sy,
         CAST(coalesce(sum((year - 2030) * (year - 2030)) FILTER (WHERE total_population IS NOT NULL), 0) AS HUGEINT) AS sxx,
         CAST(sum(CAST(year - 2030 AS HUGEINT) * total_population) AS HUGEINT) AS sxy
  FROM census_panel GROUP BY state_abbr, summary_level, name
), f AS (
  SELECT *, sy * sxx - sx * sxy AS num, n * sxx - sx * sx AS den FROM s
)
SELECT state_abbr, summary_level, name, points,
  CASE WHEN x0 < x1 THEN CAST(sign(num) * sign(den) * (abs(num) // abs(den)
       + CASE WHEN 2 * (abs(num) % abs(den)) > abs(den)
                OR (2 * (abs(num) % abs(den)) = abs(den) AND (abs(num) // abs(den)) % 2 = 1) THEN 1 ELSE 0 END) AS BIGINT) END AS forecast
FROM f
