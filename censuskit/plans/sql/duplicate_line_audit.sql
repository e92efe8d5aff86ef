-- Per raw file: rows, distinct (line_no, line), extra copies, and copies later than the first of their line.
WITH l AS (
  SELECT path, line_no, line, loaded_at FROM geo_lines
  UNION ALL
  SELECT path, line_no, line, loaded_at FROM count_lines
), f AS (
  SELECT *, min(loaded_at) OVER (PARTITION BY path, line_no, line) AS first_at FROM l
)
SELECT path, count(*) AS rows, count(DISTINCT (line_no, line)) AS distinct_lines,
       count(*) - count(DISTINCT (line_no, line)) AS extra_copies,
       count_if(loaded_at > first_at) AS late_copies
FROM f GROUP BY path
