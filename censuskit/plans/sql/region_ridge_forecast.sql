-- Ridge regression of regional totals on (year, region index) in closed form:
-- (C + (0.1 / s) diag(C)) b = c, intercept = mean(y) - b . mean(x); prediction at 2030.
WITH t AS (
  SELECT year, region, CAST(sum(total_population) AS DOUBLE) AS y
  FROM census_panel
  WHERE summary_level = 40 AND year IS NOT NULL AND region IS NOT NULL AND total_population IS NOT NULL
  GROUP BY year, region
), idx AS (
  SELECT region, CAST(row_number() OVER (ORDER BY count(*) DESC, region) - 1 AS DOUBLE) AS ix
  FROM t GROUP BY region
), xy AS (
  SELECT CAST(t.year AS DOUBLE) AS x1, idx.ix AS x2, t.y, t.region, t.year FROM t JOIN idx USING (region)
), m AS (
  SELECT var_pop(x1) AS c11, var_pop(x2) AS c22, covar_pop(x1, x2) AS c12,
         covar_pop(x1, y) AS d1, covar_pop(x2, y) AS d2, 0.1 / stddev_pop(y) AS lam,
         avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my
  FROM xy
), b AS (
  SELECT *, c11 * (1 + lam) AS a11, c22 * (1 + lam) AS a22 FROM m
), coef AS (
  SELECT *, (a22 * d1 - c12 * d2) / (a11 * a22 - c12 * c12) AS b1,
            (a11 * d2 - c12 * d1) / (a11 * a22 - c12 * c12) AS b2
  FROM b
)
SELECT i.region,
       (coef.my - coef.b1 * coef.m1 - coef.b2 * coef.m2) + coef.b1 * 2030 + coef.b2 * i.ix AS prediction_2030,
       CAST(max(xy.y) FILTER (WHERE xy.year = 2020) AS BIGINT) AS population_2020
FROM idx i CROSS JOIN coef LEFT JOIN xy ON xy.region = i.region
GROUP BY i.region, i.ix, coef.my, coef.b1, coef.m1, coef.b2, coef.m2
