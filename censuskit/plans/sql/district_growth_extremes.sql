-- The 10 fastest-growing and 10 steepest-declining districts, 2000 to 2020.
WITH w AS (
  SELECT state_abbr, name,
         max(total_population) FILTER (WHERE year = 2000) AS p0,
         max(total_population) FILTER (WHERE year = 2020) AS p2
  FROM census_panel WHERE summary_level = 500 GROUP BY state_abbr, name
  HAVING count_if(year = 2000) = 1 AND count_if(year = 2010) = 1 AND count_if(year = 2020) = 1
), c AS (
  SELECT state_abbr, name, CASE WHEN p0 <> 0 THEN CAST(p2 - p0 AS DOUBLE) / p0 * 100 END AS pop_chg_overall FROM w
), nn AS (SELECT * FROM c WHERE pop_chg_overall IS NOT NULL),
g AS (SELECT 'growth' AS direction, CAST(row_number() OVER (ORDER BY pop_chg_overall DESC, state_abbr, name) AS INTEGER) AS rank,
             state_abbr, name, pop_chg_overall FROM nn),
d AS (SELECT 'decline' AS direction, CAST(row_number() OVER (ORDER BY pop_chg_overall ASC, state_abbr, name) AS INTEGER) AS rank,
             state_abbr, name, pop_chg_overall FROM nn)
SELECT * FROM g WHERE rank <= 10
UNION ALL
SELECT * FROM d WHERE rank <= 10
