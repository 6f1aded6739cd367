-- Per carrier and cause: delayed flights, minutes and share of the carrier's cause minutes.
WITH b AS (
  SELECT * FROM flight_records
  WHERE cancelled IS DISTINCT FROM 1
    AND (air_system_delay IS NOT NULL OR security_delay IS NOT NULL OR airline_delay IS NOT NULL
         OR late_aircraft_delay IS NOT NULL OR weather_delay IS NOT NULL)),
m AS (
  SELECT airline, 'air_system_delay' AS cause, count_if(air_system_delay > 0) AS flights,
         coalesce(sum(air_system_delay), 0) AS minutes FROM b GROUP BY airline
  UNION ALL SELECT airline, 'security_delay', count_if(security_delay > 0), coalesce(sum(security_delay), 0) FROM b GROUP BY airline
  UNION ALL SELECT airline, 'airline_delay', count_if(airline_delay > 0), coalesce(sum(airline_delay), 0) FROM b GROUP BY airline
  UNION ALL SELECT airline, 'late_aircraft_delay', count_if(late_aircraft_delay > 0), coalesce(sum(late_aircraft_delay), 0) FROM b GROUP BY airline
  UNION ALL SELECT airline, 'weather_delay', count_if(weather_delay > 0), coalesce(sum(weather_delay), 0) FROM b GROUP BY airline),
t AS (SELECT *, sum(minutes) OVER (PARTITION BY airline) AS total FROM m),
p AS (SELECT *, CASE WHEN total > 0 THEN (abs(minutes) * 20000 + total) // (2 * total) END AS bp FROM t),
names AS (SELECT code, max(name) AS name FROM airlines GROUP BY code)
SELECT airline, coalesce(name, 'Unknown code (' || airline || ')') AS airline_name, cause,
       CAST(flights AS BIGINT) AS flights, CAST(minutes AS BIGINT) AS minutes,
       CASE WHEN bp IS NOT NULL THEN
         (CASE WHEN minutes < 0 AND bp > 0 THEN '-' ELSE '' END)
         || CAST(bp // 100 AS VARCHAR) || '.' || lpad(CAST(bp % 100 AS VARCHAR), 2, '0') || '%'
       END AS share
FROM p LEFT JOIN names ON code = airline
