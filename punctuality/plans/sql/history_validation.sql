-- Checks of the six stored history tables: one row per table and check, with failing rows.
WITH airport_codes AS (SELECT DISTINCT code FROM airports),
airline_codes AS (SELECT DISTINCT code FROM airlines),
ap AS (SELECT h.*, count(*) OVER (PARTITION BY airport) AS n,
              airport IN (SELECT code FROM airport_codes) AS known
       FROM airport_history h),
al AS (SELECT h.*, count(*) OVER (PARTITION BY airline) AS n,
              airline IN (SELECT code FROM airline_codes) AS known
       FROM airline_history h),
wd AS (SELECT h.*, count(*) OVER (PARTITION BY day_of_week) AS n FROM weekday_history h),
checks AS (
  SELECT 'airport_history' AS history_table, 'negative' AS "check", 1 AS pos,
         (SELECT count(*) FROM ap) AS rows, (SELECT count_if(flights < 0) FROM ap) AS failing_rows
  UNION ALL SELECT 'airport_history', 'duplicate_key', 2, (SELECT count(*) FROM ap), (SELECT count_if(n > 1) FROM ap)
  UNION ALL SELECT 'airport_history', 'unknown_code', 3, (SELECT count(*) FROM ap), (SELECT count_if(NOT known) FROM ap)
  UNION ALL SELECT 'airline_history', 'negative', 4, (SELECT count(*) FROM al), (SELECT count_if(flights < 0) FROM al)
  UNION ALL SELECT 'airline_history', 'duplicate_key', 5, (SELECT count(*) FROM al), (SELECT count_if(n > 1) FROM al)
  UNION ALL SELECT 'airline_history', 'unknown_code', 6, (SELECT count(*) FROM al), (SELECT count_if(NOT known) FROM al)
  UNION ALL SELECT 'weekday_history', 'negative', 7, (SELECT count(*) FROM wd), (SELECT count_if(flights < 0) FROM wd)
  UNION ALL SELECT 'weekday_history', 'duplicate_key', 8, (SELECT count(*) FROM wd), (SELECT count_if(n > 1) FROM wd)
  UNION ALL SELECT 'weekday_history', 'bad_weekday', 9, (SELECT count(*) FROM wd),
    (SELECT count_if(day_of_week IS NULL OR day_of_week NOT IN ('1', '2', '3', '4', '5', '6', '7')) FROM wd)
  UNION ALL SELECT 'carrier_history', 'unknown_code', 10, (SELECT count(*) FROM carrier_history),
    (SELECT count_if(airport NOT IN (SELECT code FROM airport_codes) OR airline NOT IN (SELECT code FROM airline_codes))
     FROM carrier_history)
  UNION ALL SELECT 'route_history', 'unknown_code', 11, (SELECT count(*) FROM route_history),
    (SELECT count_if(origin NOT IN (SELECT code FROM airport_codes) OR dest NOT IN (SELECT code FROM airport_codes))
     FROM route_history)
  UNION ALL SELECT 'cause_history', 'negative', 12, (SELECT count(*) FROM cause_history),
    (SELECT count_if(air_system_delay < 0 OR security_delay < 0 OR airline_delay < 0
                     OR late_aircraft_delay < 0 OR weather_delay < 0) FROM cause_history)
  UNION ALL SELECT 'cause_history', 'all_zero', 13, (SELECT count(*) FROM cause_history),
    (SELECT count_if(air_system_delay = 0 AND security_delay = 0 AND airline_delay = 0
                     AND late_aircraft_delay = 0 AND weather_delay = 0) FROM cause_history))
SELECT history_table, "check", CAST(rows AS BIGINT) AS rows, CAST(failing_rows AS BIGINT) AS failing_rows
FROM checks ORDER BY pos
