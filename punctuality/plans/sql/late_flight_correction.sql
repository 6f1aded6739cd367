-- Stored history plus the flown flights that arrived after the day on which their month was counted.
WITH runs AS (
  SELECT CAST(last_year AS INTEGER) * 100 + CAST(last_month AS INTEGER) AS last, strptime(processed, '%d.%m.%Y') AS day
  FROM run_journal),
counted AS (
  SELECT period, min(day) AS counted_on
  FROM (SELECT DISTINCT year * 100 + month AS period FROM flight_records) JOIN runs ON last >= period GROUP BY period),
missed AS (
  SELECT f.* FROM flight_records f JOIN counted ON period = year * 100 + month
  WHERE cancelled IS DISTINCT FROM 1 AND CAST(loaded_at AS DATE) > counted_on),
missed_causes AS (
  SELECT c.cause, c.minutes FROM missed, LATERAL (VALUES
    ('air_system_delay', air_system_delay), ('security_delay', security_delay), ('airline_delay', airline_delay),
    ('late_aircraft_delay', late_aircraft_delay), ('weather_delay', weather_delay)) c(cause, minutes)
  UNION ALL SELECT unnest(['air_system_delay', 'security_delay', 'airline_delay', 'late_aircraft_delay', 'weather_delay']), 0),
cause_history_causes AS (
  SELECT c.cause, c.minutes FROM cause_history, LATERAL (VALUES
    ('air_system_delay', air_system_delay), ('security_delay', security_delay), ('airline_delay', airline_delay),
    ('late_aircraft_delay', late_aircraft_delay), ('weather_delay', weather_delay)) c(cause, minutes)
  UNION ALL SELECT unnest(['air_system_delay', 'security_delay', 'airline_delay', 'late_aircraft_delay', 'weather_delay']), 0),
stored AS (
  SELECT 'airports' AS measure, airport AS code, NULL AS second_code, flights AS v FROM airport_history
  UNION ALL SELECT 'airlines', airline, NULL, flights FROM airline_history
  UNION ALL SELECT 'weekdays', day_of_week, NULL, flights FROM weekday_history
  UNION ALL SELECT 'carriers', airport, airline, 1 FROM carrier_history
  UNION ALL SELECT 'destinations', origin, dest, 1 FROM route_history
  UNION ALL SELECT 'cause_flights', cause, NULL, CASE WHEN minutes > 0 THEN 1 ELSE 0 END FROM cause_history_causes
  UNION ALL SELECT 'cause_minutes', cause, NULL, coalesce(minutes, 0) FROM cause_history_causes),
other AS (
  SELECT 'airports' AS measure, origin AS code, NULL AS second_code, 1 AS v FROM missed
  UNION ALL SELECT 'airports', dest, NULL, 1 FROM missed
  UNION ALL SELECT 'airlines', airline, NULL, 1 FROM missed WHERE elapsed_time <= scheduled_time
  UNION ALL SELECT 'weekdays', CAST(day_of_week AS VARCHAR), NULL, 1 FROM missed WHERE arrival_delay <= 0
  UNION ALL SELECT 'carriers', origin, airline, 1 FROM missed WHERE departure_delay <= 0
  UNION ALL SELECT 'destinations', origin, dest, 1 FROM missed WHERE departure_delay <= 0
  UNION ALL SELECT 'cause_flights', cause, NULL, CASE WHEN minutes > 0 THEN 1 ELSE 0 END FROM missed_causes
  UNION ALL SELECT 'cause_minutes', cause, NULL, coalesce(minutes, 0) FROM missed_causes)
SELECT measure, code, second_code, CAST(sum(l) AS BIGINT) AS stored, CAST(sum(r) AS BIGINT) AS added,
       CAST(sum(l) + sum(r) AS BIGINT) AS corrected
FROM (SELECT measure, code, second_code, v AS l, 0 AS r FROM stored
      UNION ALL SELECT measure, code, second_code, 0, v FROM other)
GROUP BY ALL
