-- Flight rows identical in all columns that occur at least twice.
SELECT year, month, day, day_of_week, airline, flight_number, origin, dest, departure_delay,
       scheduled_time, elapsed_time, arrival_delay, cancelled, air_system_delay, security_delay,
       airline_delay, late_aircraft_delay, weather_delay, archive, loaded_at,
       CAST(count(*) AS BIGINT) AS copies
FROM flight_records
GROUP BY ALL HAVING count(*) >= 2
