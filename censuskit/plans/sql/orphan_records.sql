-- Records of complete 2010/2020 states missing from at least one of their three delivery files.
WITH raw AS (
  SELECT path, line_no, line FROM geo_lines UNION ALL SELECT path, line_no, line FROM count_lines
), l AS (
  SELECT DISTINCT path, line_no, regexp_replace(line, '\r$', '') AS line FROM raw
), d AS (
  SELECT *, CAST(split_part(path, '/', 1) AS INTEGER) AS vintage,
         lower(substr(split_part(path, '/', 3), 1, 2)) AS st,
         CASE WHEN regexp_full_match(lower(split_part(path, '/', 3)), '[a-z]{2}geo[0-9]*\.u?pl') THEN 'geo'
              WHEN regexp_full_match(lower(split_part(path, '/', 3)), '[a-z]{2}00001[0-9]*\.u?pl') THEN 'segment1'
              WHEN regexp_full_match(lower(split_part(path, '/', 3)), '[a-z]{2}00002[0-9]*\.u?pl') THEN 'segment2' END AS kind
  FROM l
), complete AS (
  SELECT vintage, st FROM d WHERE kind IS NOT NULL GROUP BY vintage, st
  HAVING bool_or(kind = 'geo') AND bool_or(kind = 'segment1') AND bool_or(kind = 'segment2')
), k AS (
  SELECT d.vintage, kind,
    nullif(trim(CASE WHEN kind = 'geo' AND d.vintage = 2010 THEN substr(line, 7, 2)
                     WHEN kind = 'geo' THEN split_part(line, '|', 2)
                     WHEN d.vintage = 2010 THEN split_part(line, ',', 2)
                     ELSE split_part(line, '|', 2) END), '') AS state_abbr,
    CAST(nullif(regexp_extract(CASE WHEN kind = 'geo' AND d.vintage = 2010 THEN substr(line, 19, 7)
                     WHEN kind = 'geo' THEN split_part(line, '|', 8)
                     WHEN d.vintage = 2010 THEN split_part(line, ',', 5)
                     ELSE split_part(line, '|', 5) END, '[0-9]+'), '') AS BIGINT) AS logrecno
  FROM d JOIN complete c ON d.vintage = c.vintage AND d.st = c.st
  WHERE kind IS NOT NULL AND d.vintage IN (2010, 2020)
)
SELECT vintage, state_abbr, logrecno,
       bool_or(kind = 'geo') AS in_geo, bool_or(kind = 'segment1') AS in_segment1, bool_or(kind = 'segment2') AS in_segment2
FROM k WHERE state_abbr IS NOT NULL AND logrecno IS NOT NULL
GROUP BY vintage, state_abbr, logrecno
HAVING NOT (bool_or(kind = 'geo') AND bool_or(kind = 'segment1') AND bool_or(kind = 'segment2'))
