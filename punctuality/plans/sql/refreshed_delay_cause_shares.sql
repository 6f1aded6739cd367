-- Each cause's minutes and share over stored and new breakdowns.
WITH mark AS (SELECT coalesce(max(TRY_CAST(last_year AS INTEGER) * 100 + TRY_CAST(last_month AS INTEGER)), 0) AS mark FROM run_journal),
new AS (SELECT f.* FROM flight_records f, mark WHERE f.cancelled IS DISTINCT FROM 1 AND f.year * 100 + f.month > mark.mark),
b AS (
  SELECT air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay FROM cause_history
  UNION ALL
  SELECT air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay FROM new
  WHERE air_system_delay IS NOT NULL OR security_delay IS NOT NULL OR airline_delay IS NOT NULL
     OR late_aircraft_delay IS NOT NULL OR weather_delay IS NOT NULL),
m AS (
  SELECT 'air_system_delay' AS cause, coalesce(sum(air_system_delay), 0) AS minutes FROM b
  UNION ALL SELECT 'security_delay', coalesce(sum(security_delay), 0) FROM b
  UNION ALL SELECT 'airline_delay', coalesce(sum(airline_delay), 0) FROM b
  UNION ALL SELECT 'late_aircraft_delay', coalesce(sum(late_aircraft_delay), 0) FROM b
  UNION ALL SELECT 'weather_delay', coalesce(sum(weather_delay), 0) FROM b),
t AS (SELECT *, sum(minutes) OVER () AS total FROM m),
p AS (SELECT *, CASE WHEN total > 0 THEN (abs(minutes) * 20000 + total) // (2 * total) END AS bp FROM t)
SELECT cause, CAST(minutes AS BIGINT) AS minutes,
       CASE WHEN bp IS NOT NULL THEN
         (CASE WHEN minutes < 0 AND bp > 0 THEN '-' ELSE '' END)
         || CAST(bp // 100 AS VARCHAR) || '.' || lpad(CAST(bp % 100 AS VARCHAR), 2, '0') || '%'
       END AS share
FROM p
