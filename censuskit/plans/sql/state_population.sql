-- Every state row: name, population and year.
SELECT name AS state, total_population, year FROM census_panel WHERE summary_level = 40
