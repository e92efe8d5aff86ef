-- Well-formedness of each record layout: duplicate names, and gaps between fixed-width slices.
WITH o AS (
  SELECT *, lag(start + width) OVER (PARTITION BY vintage, file_kind ORDER BY position) AS prev_end,
         row_number() OVER (PARTITION BY vintage, file_kind ORDER BY position) AS i
  FROM layouts
), d AS (
  SELECT vintage, file_kind, count(*) AS dups FROM (
    SELECT vintage, file_kind, field FROM layouts GROUP BY vintage, file_kind, field HAVING count(*) > 1
  ) GROUP BY vintage, file_kind
), a AS (
  SELECT vintage, file_kind, count(*) AS fields, max(start + width - 1) AS w,
         count_if(start IS DISTINCT FROM (CASE WHEN i = 1 THEN 1 ELSE prev_end END)) AS g,
         count(start) AS starts
  FROM o GROUP BY vintage, file_kind
)
SELECT a.vintage, a.file_kind, a.fields, CAST(coalesce(d.dups, 0) AS BIGINT) AS duplicate_names,
       CASE WHEN starts > 0 THEN CAST(w AS INTEGER) END AS total_width,
       CASE WHEN starts > 0 THEN g END AS gaps,
       coalesce(d.dups, 0) = 0 AND (starts = 0 OR g = 0) AS ok
FROM a LEFT JOIN d ON a.vintage = d.vintage AND a.file_kind = d.file_kind
