-- Change of every place row since the place's previous row.
SELECT unique_key, year, state_abbr, name, total_population,
       lag(year) OVER w AS previous_year,
       total_population - lag(total_population) OVER w AS change
FROM census_panel WHERE summary_level = 160
WINDOW w AS (PARTITION BY state_abbr, name ORDER BY year, logrecno)
