-- Raw 2010/2020 lines that cannot be parsed, with the first reason that applies:
-- short (2010 geography under 500 characters, or fewer fields than the layout), long (more fields),
-- bad_key (STUSAB differs from the state folder, or LOGRECNO is not seven digits), bad_cell (a count cell that is
-- not a non-negative integer). Layout sizes: 2020 geography 97 fields, segment 1 149, segment 2 152.
WITH raw AS (
  SELECT path, line_no, line FROM geo_lines UNION ALL SELECT path, line_no, line FROM count_lines
), l AS (
  SELECT DISTINCT path, line_no, regexp_replace(line, '\r$', '') AS line FROM raw
), d AS (
  SELECT *, CAST(split_part(path, '/', 1) AS INTEGER) AS vintage, split_part(path, '/', 2) AS folder,
         CASE WHEN regexp_full_match(lower(split_part(path, '/', 3)), '[a-z]{2}geo[0-9]*\.u?pl') THEN 'geo'
              WHEN regexp_full_match(lower(split_part(path, '/', 3)), '[a-z]{2}00001[0-9]*\.u?pl') THEN 'segment1'
              WHEN regexp_full_match(lower(split_part(path, '/', 3)), '[a-z]{2}00002[0-9]*\.u?pl') THEN 'segment2' END AS kind
  FROM l
), p AS (
  SELECT *,
    CASE WHEN kind = 'geo' AND vintage = 2010 THEN NULL
         ELSE string_split(line, CASE WHEN vintage = 2010 THEN ',' ELSE '|' END) END AS parts,
    CASE kind WHEN 'geo' THEN 97 WHEN 'segment1' THEN 149 ELSE 152 END AS n
  FROM d WHERE kind IS NOT NULL AND vintage IN (2010, 2020)
), c AS (
  SELECT path, line_no,
    CASE WHEN kind = 'geo' AND vintage = 2010 THEN length(line) < 500 ELSE len(parts) < n END AS is_short,
    CASE WHEN kind = 'geo' AND vintage = 2010 THEN false ELSE len(parts) > n END AS is_long,
    CASE WHEN kind = 'geo' AND vintage = 2010 THEN trim(substr(line, 7, 2))
         ELSE trim(parts[2]) END AS stusab,
    CASE WHEN kind = 'geo' AND vintage = 2010 THEN substr(line, 19, 7)
         WHEN kind = 'geo' THEN parts[8] ELSE parts[5] END AS logrec,
    CASE WHEN kind = 'geo' THEN false
         ELSE list_bool_or(list_transform(parts[6:], lambda x: NOT regexp_full_match(x, '[0-9]+'))) END AS bad_cell,
    folder
  FROM p
)
SELECT path, line_no,
  CASE WHEN is_short THEN 'short' WHEN is_long THEN 'long'
       WHEN stusab IS NULL OR stusab = '' OR lower(stusab) <> lower(folder)
            OR NOT coalesce(regexp_full_match(logrec, '[0-9]{7}'), false) THEN 'bad_key'
       WHEN coalesce(bad_cell, false) THEN 'bad_cell' END AS reason
FROM c
WHERE is_short OR is_long OR stusab IS NULL OR stusab = '' OR lower(stusab) <> lower(folder)
   OR NOT coalesce(regexp_full_match(logrec, '[0-9]{7}'), false) OR coalesce(bad_cell, false)
