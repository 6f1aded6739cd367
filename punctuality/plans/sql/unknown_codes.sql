-- Uses of airport and carrier codes that no dictionary lists, by role and code.
WITH flown AS (
  SELECT *, year * 100 + month AS period FROM flight_records WHERE cancelled IS DISTINCT FROM 1),
uses AS (
  SELECT 'airline' AS role, airline AS code, period FROM flown
  WHERE airline NOT IN (SELECT code FROM airlines)
  UNION ALL
  SELECT 'airport', airport, period
  FROM (SELECT origin AS airport, period FROM flown UNION ALL SELECT dest, period FROM flown)
  WHERE airport NOT IN (SELECT code FROM airports))
SELECT role, code, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(min(period) AS INTEGER) AS first_period, CAST(max(period) AS INTEGER) AS last_period
FROM uses GROUP BY role, code
