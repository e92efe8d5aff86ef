-- Number and share (half-even, 2 decimals) of stagnant districts per span.
WITH w AS (
  SELECT state_abbr, name,
         max(total_population) FILTER (WHERE year = 2000) AS p0,
         max(total_population) FILTER (WHERE year = 2010) AS p1,
         max(total_population) FILTER (WHERE year = 2020) AS p2
  FROM census_panel WHERE summary_level = 500 GROUP BY state_abbr, name
  HAVING count_if(year = 2000) = 1 AND count_if(year = 2010) = 1 AND count_if(year = 2020) = 1
), f AS (
  SELECT coalesce(abs(CASE WHEN p0 <> 0 THEN CAST(p1 - p0 AS DOUBLE) / p0 * 100 END) < 2, false) AS s1,
         coalesce(abs(CASE WHEN p1 <> 0 THEN CAST(p2 - p1 AS DOUBLE) / p1 * 100 END) < 2, false) AS s2,
         coalesce(abs(CASE WHEN p0 <> 0 THEN CAST(p2 - p0 AS DOUBLE) / p0 * 100 END) < 2, false) AS s3
  FROM w
), a AS (
  SELECT count(*) AS districts, count_if(s1) AS n1, count_if(s2) AS n2, count_if(s3) AS n3 FROM f
), spans AS (
  SELECT '2000-2010' AS span, districts, n1 AS stagnant FROM a
  UNION ALL SELECT '2010-2020', districts, n2 FROM a
  UNION ALL SELECT '2000-2020', districts, n3 FROM a
), parts AS (
  SELECT *, CAST(stagnant AS HUGEINT) * 10000 AS n, CAST(districts AS HUGEINT) AS d FROM spans
)
SELECT span, CAST(districts AS BIGINT) AS districts, CAST(stagnant AS BIGINT) AS stagnant,
       CASE WHEN d <> 0 THEN CAST(sign(n) * sign(d) * (abs(n) // abs(d)
            + CASE WHEN 2 * (abs(n) % abs(d)) > abs(d)
                     OR (2 * (abs(n) % abs(d)) = abs(d) AND (abs(n) // abs(d)) % 2 = 1) THEN 1 ELSE 0 END)
            AS DOUBLE) / 100 END AS percent
FROM parts
