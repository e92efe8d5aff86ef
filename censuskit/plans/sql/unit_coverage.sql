-- Units of each level by the number of census years they appear in.
WITH u AS (
  SELECT state_abbr, summary_level, name, count(DISTINCT year) AS years_present, count(*) AS rows
  FROM census_panel GROUP BY state_abbr, summary_level, name
)
SELECT summary_level, CAST(years_present AS INTEGER) AS years_present, count(*) AS units,
       count_if(rows > years_present) AS repeated_rows
FROM u GROUP BY summary_level, years_present
