-- Ten-bin equal-width histogram of county population per year.
WITH v AS (
  SELECT year, CAST(total_population AS DOUBLE) AS x FROM census_panel
  WHERE summary_level = 50 AND total_population IS NOT NULL
), b AS (
  SELECT year, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
               CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v GROUP BY year
), bw AS (SELECT year, lo, hi, (hi - lo) / 10 AS w FROM b),
binned AS (SELECT v.year, least(CAST(floor((x - lo) / w) AS INTEGER) + 1, 10) AS bin FROM v JOIN bw ON v.year = bw.year),
counts AS (SELECT year, bin, count(*) AS n FROM binned GROUP BY year, bin)
SELECT bw.year, CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * w AS lower,
       CASE WHEN g.bin = 10 THEN hi ELSE lo + g.bin * w END AS upper, coalesce(n, 0) AS n
FROM bw CROSS JOIN range(1, 11) g(bin) LEFT JOIN counts c ON c.year = bw.year AND c.bin = g.bin
