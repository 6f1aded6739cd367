-- Each cause's minutes and share of all cause minutes over flown breakdowns.
WITH b AS (
  SELECT * FROM flight_records
  WHERE cancelled IS DISTINCT FROM 1
    AND (air_system_delay IS NOT NULL OR security_delay IS NOT NULL OR airline_delay IS NOT NULL
         OR late_aircraft_delay IS NOT NULL OR weather_delay IS NOT NULL)),
m AS (
  SELECT 'air_system_delay' AS cause, CAST(coalesce(sum(air_system_delay), 0) AS BIGINT) AS minutes FROM b
  UNION ALL SELECT 'security_delay', CAST(coalesce(sum(security_delay), 0) AS BIGINT) FROM b
  UNION ALL SELECT 'airline_delay', CAST(coalesce(sum(airline_delay), 0) AS BIGINT) FROM b
  UNION ALL SELECT 'late_aircraft_delay', CAST(coalesce(sum(late_aircraft_delay), 0) AS BIGINT) FROM b
  UNION ALL SELECT 'weather_delay', CAST(coalesce(sum(weather_delay), 0) AS BIGINT) FROM b),
t AS (SELECT *, sum(minutes) OVER () AS total FROM m),
p AS (SELECT *, CASE WHEN total > 0 THEN (abs(minutes) * 20000 + total) // (2 * total) END AS bp FROM t)
SELECT cause, minutes,
       CASE WHEN bp IS NOT NULL THEN
         (CASE WHEN minutes < 0 AND bp > 0 THEN '-' ELSE '' END)
         || CAST(bp // 100 AS VARCHAR) || '.' || lpad(CAST(bp % 100 AS VARCHAR), 2, '0') || '%'
       END AS share
FROM p
