-- Ten-bin equal-width histogram of the growth rate of metropolitan place rows.
WITH p AS (SELECT * FROM census_panel WHERE summary_level = 160),
u AS (
  SELECT state_abbr, name,
         max(total_population) FILTER (WHERE year = 2000) AS total_population_2000,
         max(total_population) FILTER (WHERE year = 2020) AS total_population_2020
  FROM p GROUP BY state_abbr, name
  HAVING count_if(year = 2000) = 1 AND count_if(year = 2020) = 1
), pg AS (
  SELECT p.*, total_population_2000, total_population_2020,
         CASE WHEN total_population_2000 > 0 AND total_population_2020 IS NOT NULL
              THEN CAST(total_population_2020 - total_population_2000 AS DOUBLE) / total_population_2000 * 100 END AS growth_rate
  FROM p JOIN u ON p.state_abbr = u.state_abbr AND p.name = u.name
), v AS (
  SELECT growth_rate AS x FROM pg WHERE metro_status = 'Metropolitan' AND growth_rate IS NOT NULL
), b AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v HAVING count(*) > 0
), bw AS (SELECT lo, hi, (hi - lo) / 10 AS w FROM b),
binned AS (SELECT least(CAST(floor((x - lo) / w) AS INTEGER) + 1, 10) AS bin FROM v, bw),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * w AS lower,
       CASE WHEN g.bin = 10 THEN hi ELSE lo + g.bin * w END AS upper, coalesce(n, 0) AS n
FROM bw CROSS JOIN range(1, 11) g(bin) LEFT JOIN counts c ON c.bin = g.bin
