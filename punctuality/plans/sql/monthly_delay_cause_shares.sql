-- Per month with breakdowns: flights delayed by each cause, its minutes and share.
WITH b AS (
  SELECT *, year * 100 + month AS period FROM flight_records
  WHERE cancelled IS DISTINCT FROM 1
    AND (air_system_delay IS NOT NULL OR security_delay IS NOT NULL OR airline_delay IS NOT NULL
         OR late_aircraft_delay IS NOT NULL OR weather_delay IS NOT NULL)),
m AS (
  SELECT period, 'air_system_delay' AS cause, count_if(air_system_delay > 0) AS flights,
         coalesce(sum(air_system_delay), 0) AS minutes FROM b GROUP BY period
  UNION ALL SELECT period, 'security_delay', count_if(security_delay > 0), coalesce(sum(security_delay), 0) FROM b GROUP BY period
  UNION ALL SELECT period, 'airline_delay', count_if(airline_delay > 0), coalesce(sum(airline_delay), 0) FROM b GROUP BY period
  UNION ALL SELECT period, 'late_aircraft_delay', count_if(late_aircraft_delay > 0), coalesce(sum(late_aircraft_delay), 0) FROM b GROUP BY period
  UNION ALL SELECT period, 'weather_delay', count_if(weather_delay > 0), coalesce(sum(weather_delay), 0) FROM b GROUP BY period),
t AS (SELECT *, sum(minutes) OVER (PARTITION BY period) AS total FROM m),
p AS (SELECT *, CASE WHEN total > 0 THEN (abs(minutes) * 20000 + total) // (2 * total) END AS bp FROM t)
SELECT CAST(period AS INTEGER) AS period, cause, CAST(flights AS BIGINT) AS flights,
       CAST(minutes AS BIGINT) AS minutes,
       CASE WHEN bp IS NOT NULL THEN
         (CASE WHEN minutes < 0 AND bp > 0 THEN '-' ELSE '' END)
         || CAST(bp // 100 AS VARCHAR) || '.' || lpad(CAST(bp % 100 AS VARCHAR), 2, '0') || '%'
       END AS share
FROM p
