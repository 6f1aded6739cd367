-- Delivered rows with corrected codes and weekdays, equal ones merged.
WITH clean AS (
  SELECT year, month, day,
         CAST(isodow(TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE)) AS INTEGER) AS day_of_week,
         CASE WHEN airline IN (SELECT code FROM airlines) THEN airline
            ELSE coalesce((SELECT CASE WHEN count(DISTINCT code) = 1 THEN min(code) END FROM airlines
                           WHERE translate(trim(code, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = translate(trim(f.airline, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')), airline) END AS airline,
         flight_number,
         CASE WHEN origin IN (SELECT code FROM airports) THEN origin
            ELSE coalesce((SELECT CASE WHEN count(DISTINCT code) = 1 THEN min(code) END FROM airports
                           WHERE translate(trim(code, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = translate(trim(f.origin, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')), origin) END AS origin,
         CASE WHEN dest IN (SELECT code FROM airports) THEN dest
            ELSE coalesce((SELECT CASE WHEN count(DISTINCT code) = 1 THEN min(code) END FROM airports
                           WHERE translate(trim(code, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = translate(trim(f.dest, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')), dest) END AS dest,
         departure_delay, scheduled_time, elapsed_time, arrival_delay, cancelled, air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay, loaded_at
  FROM flight_records f)
SELECT year, month, day, day_of_week, airline, flight_number, origin, dest, departure_delay, scheduled_time, elapsed_time, arrival_delay, cancelled, air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay,
       count(*) AS copies, min(loaded_at) AS first_loaded_at
FROM clean GROUP BY year, month, day, day_of_week, airline, flight_number, origin, dest, departure_delay, scheduled_time, elapsed_time, arrival_delay, cancelled, air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay
