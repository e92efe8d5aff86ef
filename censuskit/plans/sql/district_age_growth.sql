-- Adult and youth counts per (state_abbr, district) and their growth, half away from zero to 2 decimals.
WITH d AS (SELECT * FROM census_panel WHERE summary_level = 500),
ok AS (
  SELECT state_abbr, name FROM d GROUP BY state_abbr, name
  HAVING count(*) = 3 AND count_if(year = 2000) = 1 AND count_if(year = 2010) = 1 AND count_if(year = 2020) = 1
), ages AS (
  SELECT d.state_abbr, district, year, total_adult_pop AS adult, total_population - total_adult_pop AS youth
  FROM d JOIN ok ON d.state_abbr = ok.state_abbr AND d.name = ok.name
  WHERE district IS NOT NULL
), w AS (
  SELECT state_abbr, district,
         max(adult) FILTER (WHERE year = 2000) AS adult_2000, max(adult) FILTER (WHERE year = 2010) AS adult_2010,
         max(adult) FILTER (WHERE year = 2020) AS adult_2020,
         max(youth) FILTER (WHERE year = 2000) AS youth_2000, max(youth) FILTER (WHERE year = 2010) AS youth_2010,
         max(youth) FILTER (WHERE year = 2020) AS youth_2020
  FROM ages GROUP BY state_abbr, district
  HAVING count_if(year = 2000) = 1 AND count_if(year = 2010) = 1 AND count_if(year = 2020) = 1
)
SELECT state_abbr, district, adult_2000, adult_2010, adult_2020,
  CASE WHEN adult_2000 <> 0 THEN CAST(sign(adult_2010 - adult_2000) * sign(adult_2000) * (abs(CAST(adult_2010 - adult_2000 AS HUGEINT) * 10000) // abs(adult_2000) + CASE WHEN 2 * (abs(CAST(adult_2010 - adult_2000 AS HUGEINT) * 10000) % abs(adult_2000)) >= abs(adult_2000) THEN 1 ELSE 0 END) AS DOUBLE) / 100 END AS adult_growth_2000_2010,
  CASE WHEN adult_2010 <> 0 THEN CAST(sign(adult_2020 - adult_2010) * sign(adult_2010) * (abs(CAST(adult_2020 - adult_2010 AS HUGEINT) * 10000) // abs(adult_2010) + CASE WHEN 2 * (abs(CAST(adult_2020 - adult_2010 AS HUGEINT) * 10000) % abs(adult_2010)) >= abs(adult_2010) THEN 1 ELSE 0 END) AS DOUBLE) / 100 END AS adult_growth_2010_2020,
  CASE WHEN adult_2000 <> 0 THEN CAST(sign(adult_2020 - adult_2000) * sign(adult_2000) * (abs(CAST(adult_2020 - adult_2000 AS HUGEINT) * 10000) // abs(adult_2000) + CASE WHEN 2 * (abs(CAST(adult_2020 - adult_2000 AS HUGEINT) * 10000) % abs(adult_2000)) >= abs(adult_2000) THEN 1 ELSE 0 END) AS DOUBLE) / 100 END AS adult_growth_2000_2020,
  youth_2000, youth_2010, youth_2020,
  CASE WHEN youth_2000 <> 0 THEN CAST(sign(youth_2010 - youth_2000) * sign(youth_2000) * (abs(CAST(youth_2010 - youth_2000 AS HUGEINT) * 10000) // abs(youth_2000) + CASE WHEN 2 * (abs(CAST(youth_2010 - youth_2000 AS HUGEINT) * 10000) % abs(youth_2000)) >= abs(youth_2000) THEN 1 ELSE 0 END) AS DOUBLE) / 100 END AS youth_growth_2000_2010,
  CASE WHEN youth_2010 <> 0 THEN CAST(sign(youth_2020 - youth_2010) * sign(youth_2010) * (abs(CAST(youth_2020 - youth_2010 AS HUGEINT) * 10000) // abs(youth_2010) + CASE WHEN 2 * (abs(CAST(youth_2020 - youth_2010 AS HUGEINT) * 10000) % abs(youth_2010)) >= abs(youth_2010) THEN 1 ELSE 0 END) AS DOUBLE) / 100 END AS youth_growth_2010_2020,
  CASE WHEN youth_2000 <> 0 THEN CAST(sign(youth_2020 - youth_2000) * sign(youth_2000) * (abs(CAST(youth_2020 - youth_2000 AS HUGEINT) * 10000) // abs(youth_2000) + CASE WHEN 2 * (abs(CAST(youth_2020 - youth_2000 AS HUGEINT) * 10000) % abs(youth_2000)) >= abs(youth_2000) THEN 1 ELSE 0 END) AS DOUBLE) / 100 END AS youth_growth_2000_2020
FROM w
