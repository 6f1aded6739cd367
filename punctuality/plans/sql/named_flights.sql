-- Every flown flight with the dictionary names of its carrier, origin and destination.
WITH airport_names AS (SELECT code, max(name) AS name FROM airports GROUP BY code),
airline_names AS (SELECT code, max(name) AS name FROM airlines GROUP BY code)
SELECT f.year, f.month, f.day, f.day_of_week,
       f.airline, coalesce(al.name, 'Unknown code (' || f.airline || ')') AS airline_name,
       f.flight_number,
       f.origin, coalesce(o.name, 'Unknown code (' || f.origin || ')') AS origin_name,
       f.dest, coalesce(d.name, 'Unknown code (' || f.dest || ')') AS dest_name,
       f.departure_delay, f.scheduled_time, f.elapsed_time, f.arrival_delay, f.cancelled,
       f.air_system_delay, f.security_delay, f.airline_delay, f.late_aircraft_delay,
       f.weather_delay, f.archive, f.loaded_at
FROM flight_records f
LEFT JOIN airline_names al ON al.code = f.airline
LEFT JOIN airport_names o ON o.code = f.origin
LEFT JOIN airport_names d ON d.code = f.dest
WHERE f.cancelled IS DISTINCT FROM 1
