-- Runs of days on which most planned departures of an airport were cancelled or late.
WITH dated AS (
  SELECT *, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS date FROM flight_records),
daily AS (
  SELECT origin, date, count(*) AS planned, count(*) FILTER (cancelled = 1) AS cancelled_rows,
         count(*) FILTER (cancelled IS DISTINCT FROM 1 AND departure_delay > 0) AS late,
         coalesce(sum(air_system_delay) FILTER (cancelled IS DISTINCT FROM 1), 0) AS air_system_delay, coalesce(sum(security_delay) FILTER (cancelled IS DISTINCT FROM 1), 0) AS security_delay, coalesce(sum(airline_delay) FILTER (cancelled IS DISTINCT FROM 1), 0) AS airline_delay, coalesce(sum(late_aircraft_delay) FILTER (cancelled IS DISTINCT FROM 1), 0) AS late_aircraft_delay, coalesce(sum(weather_delay) FILTER (cancelled IS DISTINCT FROM 1), 0) AS weather_delay
  FROM dated WHERE date IS NOT NULL GROUP BY origin, date),
runs AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY origin ORDER BY date) AS INTEGER) AS run
  FROM daily WHERE 2 * (cancelled_rows + late) > planned),
found AS (
  SELECT origin, min(date) AS first_day, max(date) AS last_day, count(*) AS days, CAST(sum(planned) AS BIGINT) AS planned,
         CAST(sum(cancelled_rows) AS BIGINT) AS cancelled, CAST(sum(late) AS BIGINT) AS late,
         sum(air_system_delay) AS air_system_delay, sum(security_delay) AS security_delay, sum(airline_delay) AS airline_delay, sum(late_aircraft_delay) AS late_aircraft_delay, sum(weather_delay) AS weather_delay
  FROM runs GROUP BY origin, run)
SELECT origin, first_day, last_day, days, planned, cancelled, late,
       CASE greatest(air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay, 0) WHEN 0 THEN NULL
         WHEN air_system_delay THEN 'air_system_delay' WHEN airline_delay THEN 'airline_delay' WHEN late_aircraft_delay THEN 'late_aircraft_delay' WHEN security_delay THEN 'security_delay' WHEN weather_delay THEN 'weather_delay' END AS main_cause
FROM found
