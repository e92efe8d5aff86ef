-- Rows and top-level columns of each input table.
SELECT 'pl_archives' AS "table", count(*) AS rows, 4 AS columns FROM pl_archives
UNION ALL SELECT 'geo_lines', count(*), 4 FROM geo_lines
UNION ALL SELECT 'count_lines', count(*), 4 FROM count_lines
UNION ALL SELECT 'layouts', count(*), 6 FROM layouts
UNION ALL SELECT 'census_panel', count(*), 19 FROM census_panel
