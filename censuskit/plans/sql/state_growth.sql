-- Percent growth per state name over three spans, half-even to 2 decimals from the integers.
WITH s AS (
  SELECT name, year, count(*) AS c, max(total_population) AS p
  FROM census_panel WHERE summary_level = 40 GROUP BY name, year
), has2000 AS (
  SELECT DISTINCT name FROM s WHERE year = 2000
), spans(from_year, to_year) AS (VALUES (2000, 2010), (2010, 2020), (2000, 2020)),
pairs AS (
  SELECT h.name AS state, sp.from_year, sp.to_year, a.p AS p_from, b.p AS p_to
  FROM has2000 h CROSS JOIN spans sp
  JOIN s a ON a.name = h.name AND a.year = sp.from_year AND a.c = 1
  JOIN s b ON b.name = h.name AND b.year = sp.to_year AND b.c = 1
  WHERE a.p IS NOT NULL AND b.p IS NOT NULL AND a.p <> 0 AND b.p <> 0
), parts AS (
  SELECT *, CAST(p_to - p_from AS HUGEINT) * 10000 AS n, CAST(p_from AS HUGEINT) AS d FROM pairs
)
SELECT state, CAST(from_year AS INTEGER) AS from_year, CAST(to_year AS INTEGER) AS to_year,
       CAST(sign(n) * sign(d) * (abs(n) // abs(d)
            + CASE WHEN 2 * (abs(n) % abs(d)) > abs(d)
                     OR (2 * (abs(n) % abs(d)) = abs(d) AND (abs(n) // abs(d)) % 2 = 1) THEN 1 ELSE 0 END)
            AS DOUBLE) / 100 AS growth_rate
FROM parts
