-- Stored one-row-per-breakdown cause history as five per-cause totals.
WITH b AS (SELECT * FROM cause_history)
SELECT 'air_system_delay' AS cause, CAST(count_if(air_system_delay > 0) AS BIGINT) AS flights,
       CAST(coalesce(sum(air_system_delay), 0) AS BIGINT) AS minutes, CAST(count(*) AS BIGINT) AS breakdowns FROM b
UNION ALL SELECT 'security_delay', count_if(security_delay > 0), coalesce(sum(security_delay), 0), count(*) FROM b
UNION ALL SELECT 'airline_delay', count_if(airline_delay > 0), coalesce(sum(airline_delay), 0), count(*) FROM b
UNION ALL SELECT 'late_aircraft_delay', count_if(late_aircraft_delay > 0), coalesce(sum(late_aircraft_delay), 0), count(*) FROM b
UNION ALL SELECT 'weather_delay', count_if(weather_delay > 0), coalesce(sum(weather_delay), 0), count(*) FROM b
