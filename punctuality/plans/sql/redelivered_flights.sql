-- Flights equal in all flight fields that arrived in two or more archives.
SELECT year, month, day, day_of_week, airline, flight_number, origin, dest, departure_delay,
       scheduled_time, elapsed_time, arrival_delay, cancelled, air_system_delay, security_delay,
       airline_delay, late_aircraft_delay, weather_delay,
       CAST(count(DISTINCT archive) AS BIGINT) AS archives, CAST(count(*) AS BIGINT) AS rows,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM flight_records
GROUP BY year, month, day, day_of_week, airline, flight_number, origin, dest, departure_delay,
         scheduled_time, elapsed_time, arrival_delay, cancelled, air_system_delay, security_delay,
         airline_delay, late_aircraft_delay, weather_delay
HAVING count(DISTINCT archive) >= 2
