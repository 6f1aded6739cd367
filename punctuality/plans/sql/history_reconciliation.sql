-- Stored history against a recount of the flown flights up to the journal's mark.
WITH recount AS (
  SELECT * FROM flight_records
  WHERE cancelled IS DISTINCT FROM 1 AND year * 100 + month <= (SELECT coalesce(max(CAST(last_year AS INTEGER) * 100 + CAST(last_month AS INTEGER)), 0) FROM run_journal)),
recount_causes AS (
  SELECT c.cause, c.minutes FROM recount, LATERAL (VALUES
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
  SELECT 'airports' AS measure, origin AS code, NULL AS second_code, 1 AS v FROM recount
  UNION ALL SELECT 'airports', dest, NULL, 1 FROM recount
  UNION ALL SELECT 'airlines', airline, NULL, 1 FROM recount WHERE elapsed_time <= scheduled_time
  UNION ALL SELECT 'weekdays', CAST(day_of_week AS VARCHAR), NULL, 1 FROM recount WHERE arrival_delay <= 0
  UNION ALL SELECT 'carriers', origin, airline, 1 FROM recount WHERE departure_delay <= 0
  UNION ALL SELECT 'destinations', origin, dest, 1 FROM recount WHERE departure_delay <= 0
  UNION ALL SELECT 'cause_flights', cause, NULL, CASE WHEN minutes > 0 THEN 1 ELSE 0 END FROM recount_causes
  UNION ALL SELECT 'cause_minutes', cause, NULL, coalesce(minutes, 0) FROM recount_causes)
SELECT measure, code, second_code, CAST(sum(l) AS BIGINT) AS stored, CAST(sum(r) AS BIGINT) AS recounted,
       CAST(sum(l) - sum(r) AS BIGINT) AS difference
FROM (SELECT measure, code, second_code, v AS l, 0 AS r FROM stored
      UNION ALL SELECT measure, code, second_code, 0, v FROM other)
GROUP BY ALL
