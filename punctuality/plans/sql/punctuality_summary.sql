-- All counts behind the reports per month, weekday, carrier and route of flown flights.
SELECT year * 100 + month AS period, day_of_week, airline, origin, dest,
       count(*) AS flights, count(*) FILTER (elapsed_time <= scheduled_time) AS on_time_durations,
       count(*) FILTER (departure_delay <= 0) AS on_time_departures, count(*) FILTER (arrival_delay <= 0) AS on_time_arrivals,
       count(*) FILTER (coalesce(air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay) IS NOT NULL) AS breakdowns,
       count(*) FILTER (air_system_delay > 0) AS air_system_flights,
       count(*) FILTER (security_delay > 0) AS security_flights,
       count(*) FILTER (airline_delay > 0) AS airline_flights,
       count(*) FILTER (late_aircraft_delay > 0) AS late_aircraft_flights,
       count(*) FILTER (weather_delay > 0) AS weather_flights,
       CAST(sum(coalesce(air_system_delay, 0)) AS BIGINT) AS air_system_minutes,
       CAST(sum(coalesce(security_delay, 0)) AS BIGINT) AS security_minutes,
       CAST(sum(coalesce(airline_delay, 0)) AS BIGINT) AS airline_minutes,
       CAST(sum(coalesce(late_aircraft_delay, 0)) AS BIGINT) AS late_aircraft_minutes,
       CAST(sum(coalesce(weather_delay, 0)) AS BIGINT) AS weather_minutes
FROM flight_records WHERE cancelled IS DISTINCT FROM 1
GROUP BY ALL
