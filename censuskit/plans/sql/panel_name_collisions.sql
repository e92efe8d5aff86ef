-- Names held by more than one row in a year, state and level, with their record numbers ascending.
SELECT year, state_abbr, summary_level, name, count(*) AS n, list(logrecno ORDER BY logrecno) AS logrecnos
FROM census_panel GROUP BY year, state_abbr, summary_level, name HAVING count(*) > 1
