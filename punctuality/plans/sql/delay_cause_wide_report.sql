-- The delay cause report in two rows: flights delayed by each cause, and each cause's share of the minutes.
WITH b AS (
  SELECT * FROM flight_records
  WHERE cancelled IS DISTINCT FROM 1
    AND (air_system_delay IS NOT NULL OR security_delay IS NOT NULL OR airline_delay IS NOT NULL
         OR late_aircraft_delay IS NOT NULL OR weather_delay IS NOT NULL)),
m AS (
  SELECT 'air_system_delay' AS cause, count_if(air_system_delay > 0) AS flights,
         CAST(coalesce(sum(air_system_delay), 0) AS BIGINT) AS minutes FROM b
  UNION ALL SELECT 'security_delay', count_if(security_delay > 0), CAST(coalesce(sum(security_delay), 0) AS BIGINT) FROM b
  UNION ALL SELECT 'airline_delay', count_if(airline_delay > 0), CAST(coalesce(sum(airline_delay), 0) AS BIGINT) FROM b
  UNION ALL SELECT 'late_aircraft_delay', count_if(late_aircraft_delay > 0),
                   CAST(coalesce(sum(late_aircraft_delay), 0) AS BIGINT) FROM b
  UNION ALL SELECT 'weather_delay', count_if(weather_delay > 0), CAST(coalesce(sum(weather_delay), 0) AS BIGINT) FROM b),
t AS (SELECT *, sum(minutes) OVER () AS total FROM m),
p AS (SELECT *, CASE WHEN total > 0 THEN (abs(minutes) * 20000 + total) // (2 * total) END AS bp FROM t),
long AS (
  SELECT 'flights' AS metric, cause, CAST(CAST(flights AS BIGINT) AS VARCHAR) AS value FROM p
  UNION ALL
  SELECT 'share', cause,
         CASE WHEN bp IS NOT NULL THEN
           (CASE WHEN minutes < 0 AND bp > 0 THEN '-' ELSE '' END)
           || CAST(bp // 100 AS VARCHAR) || '.' || lpad(CAST(bp % 100 AS VARCHAR), 2, '0') || '%'
         END
  FROM p)
SELECT metric,
       max(value) FILTER (WHERE cause = 'air_system_delay') AS air_system_delay,
       max(value) FILTER (WHERE cause = 'security_delay') AS security_delay,
       max(value) FILTER (WHERE cause = 'airline_delay') AS airline_delay,
       max(value) FILTER (WHERE cause = 'late_aircraft_delay') AS late_aircraft_delay,
       max(value) FILTER (WHERE cause = 'weather_delay') AS weather_delay
FROM long GROUP BY metric ORDER BY metric
