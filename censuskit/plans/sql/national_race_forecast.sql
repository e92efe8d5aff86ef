-- National race sums per year plus a least-squares row for 2030, rounded half to even exactly:
-- with x = year - 2030 each race's value at 2030 is (Sy*Sxx - Sx*Sxy) / (n*Sxx - Sx^2).
WITH yearly AS (
  SELECT year,
         CAST(sum(white_population) AS BIGINT) AS white_population,
         CAST(sum(black_population) AS BIGINT) AS black_population,
         CAST(sum(american_indian_population) AS BIGINT) AS american_indian_population,
         CAST(sum(asian_population) AS BIGINT) AS asian_population,
         CAST(sum(native_hawaiian_population) AS BIGINT) AS native_hawaiian_population,
         CAST(sum(other_race_population) AS BIGINT) AS other_race_population,
         CAST(sum(two_or_more_races_population) AS BIGINT) AS two_or_more_races_population
  FROM census_panel WHERE summary_level = 40 GROUP BY year
), sums AS (
  SELECT 0 AS k, min(year) FILTER (WHERE white_population IS NOT NULL) AS x0, max(year) FILTER (WHERE white_population IS NOT NULL) AS x1,
         CAST(count(white_population) AS HUGEINT) AS n,
         CAST(coalesce(sum(year - 2030) FILTER (WHERE white_population IS NOT NULL), 0) AS HUGEINT) AS sx,
         CAST(sum(white_population) AS HUGEINT) AS sy,
         CAST(coalesce(sum((year - 2030) * (year - 2030)) FILTER (WHERE white_population IS NOT NULL), 0) AS HUGEINT) AS sxx,
         CAST(sum(CAST(year - 2030 AS HUGEINT) * white_population) AS HUGEINT) AS sxy
  FROM yearly
  UNION ALL
  SELECT 1 AS k, min(year) FILTER (WHERE black_population IS NOT NULL) AS x0, max(year) FILTER (WHERE black_population IS NOT NULL) AS x1,
         CAST(count(black_population) AS HUGEINT) AS n,
         CAST(coalesce(sum(year - 2030) FILTER (WHERE black_population IS NOT NULL), 0) AS HUGEINT) AS sx,
         CAST(sum(black_population) AS HUGEINT) AS sy,
         CAST(coalesce(sum((year - 2030) * (year - 2030)) FILTER (WHERE black_population IS NOT NULL), 0) AS HUGEINT) AS sxx,
         CAST(sum(CAST(year - 2030 AS HUGEINT) * black_population) AS HUGEINT) AS sxy
  FROM yearly
  UNION ALL
  SELECT 2 AS k, min(year) FILTER (WHERE american_indian_population IS NOT NULL) AS x0, max(year) FILTER (WHERE american_indian_population IS NOT NULL) AS x1,
         CAST(count(american_indian_population) AS HUGEINT) AS n,
         CAST(coalesce(sum(year - 2030) FILTER (WHERE american_indian_population IS NOT NULL), 0) AS HUGEINT) AS sx,
         CAST(sum(american_indian_population) AS HUGEINT) AS sy,
         CAST(coalesce(sum((year - 2030) * (year - 2030)) FILTER (WHERE american_indian_population IS NOT NULL), 0) AS HUGEINT) AS sxx,
         CAST(sum(CAST(year - 2030 AS HUGEINT) * american_indian_population) AS HUGEINT) AS sxy
  FROM yearly
  UNION ALL
  SELECT 3 AS k, min(year) FILTER (WHERE asian_population IS NOT NULL) AS x0, max(year) FILTER (WHERE asian_population IS NOT NULL) AS x1,
         CAST(count(asian_population) AS HUGEINT) AS n,
         CAST(coalesce(sum(year - 2030) FILTER (WHERE asian_population IS NOT NULL), 0) AS HUGEINT) AS sx,
         CAST(sum(asian_population) AS HUGEINT) AS sy,
         CAST(coalesce(sum((year - 2030) * (year - 2030)) FILTER (WHERE asian_population IS NOT NULL), 0) AS HUGEINT) AS sxx,
         CAST(sum(CAST(year - 2030 AS HUGEINT) * asian_population) AS HUGEINT) AS sxy
  FROM yearly
  UNION ALL
  SELECT 4 AS k, min(year) FILTER (WHERE native_hawaiian_population IS NOT NULL) AS x0, max(year) FILTER (WHERE native_hawaiian_population IS NOT NULL) AS x1,
         CAST(count(native_hawaiian_population) AS HUGEINT) AS n,
         CAST(coalesce(sum(year - 2030) FILTER (WHERE native_hawaiian_population IS NOT NULL), 0) AS HUGEINT) AS sx,
         CAST(sum(native_hawaiian_population) AS HUGEINT) AS sy,
         CAST(coalesce(sum((year - 2030) * (year - 2030)) FILTER (WHERE native_hawaiian_population IS NOT NULL), 0) AS HUGEINT) AS sxx,
         CAST(sum(CAST(year - 2030 AS HUGEINT) * native_hawaiian_population) AS HUGEINT) AS sxy
  FROM yearly
  UNION ALL
  SELECT 5 AS k, min(year) FILTER (WHERE other_race_population IS NOT NULL) AS x0, max(year) FILTER (WHERE other_race_population IS NOT NULL) AS x1,
         CAST(count(other_race_population) AS HUGEINT) AS n,
         CAST(coalesce(sum(year - 2030) FILTER (WHERE other_race_population IS NOT NULL), 0) AS HUGEINT) AS sx,
         CAST(sum(other_race_population) AS HUGEINT) AS sy,
         CAST(coalesce(sum((year - 2030) * (year - 2030)) FILTER (WHERE other_race_population IS NOT NULL), 0) AS HUGEINT) AS sxx,
         CAST(sum(CAST(year - 2030 AS HUGEINT) * other_race_population) AS HUGEINT) AS sxy
  FROM yearly
  UNION ALL
  SELECT 6 AS k, min(year) FILTER (WHERE two_or_more_races_population IS NOT NULL) AS x0, max(year) FILTER (WHERE two_or_more_races_population IS NOT NULL) AS x1,
         CAST(count(two_or_more_races_population) AS HUGEINT) AS n,
         CAST(coalesce(sum(year - 2030) FILTER (WHERE two_or_more_races_population IS NOT NULL), 0) AS HUGEINT) AS sx,
         CAST(sum(two_or_more_races_population) AS HUGEINT) AS sy,
         CAST(coalesce(sum((year - 2030) * (year - 2030)) FILTER (WHERE two_or_more_races_population IS NOT NULL), 0) AS HUGEINT) AS sxx,
         CAST(sum(CAST(year - 2030 AS HUGEINT) * two_or_more_races_population) AS HUGEINT) AS sxy
  FROM yearly
), line AS (
  SELECT k, x0, x1, sy * sxx - sx * sxy AS num, n * sxx - sx * sx AS den FROM sums
), fc AS (
  SELECT k, CASE WHEN x0 < x1 THEN CAST(sign(num) * sign(den) * (abs(num) // abs(den)
       + CASE WHEN 2 * (abs(num) % abs(den)) > abs(den)
                OR (2 * (abs(num) % abs(den)) = abs(den) AND (abs(num) // abs(den)) % 2 = 1) THEN 1 ELSE 0 END) AS BIGINT) END AS v
  FROM line
)
SELECT * FROM yearly
UNION ALL
SELECT 2030,
       max(v) FILTER (WHERE k = 0) AS white_population,
       max(v) FILTER (WHERE k = 1) AS black_population,
       max(v) FILTER (WHERE k = 2) AS american_indian_population,
       max(v) FILTER (WHERE k = 3) AS asian_population,
       max(v) FILTER (WHERE k = 4) AS native_hawaiian_population,
       max(v) FILTER (WHERE k = 5) AS other_race_population,
       max(v) FILTER (WHERE k = 6) AS two_or_more_races_population
FROM fc
