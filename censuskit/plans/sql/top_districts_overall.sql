-- The 10 districts with the largest mean population over three district rows.
SELECT state_abbr, district, name, avg(total_population) AS average_population, count(district) AS n
FROM census_panel WHERE summary_level = 500
GROUP BY state_abbr, district, name
HAVING count(district) = 3
ORDER BY average_population DESC NULLS LAST, state_abbr, district, name
LIMIT 10
