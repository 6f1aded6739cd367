-- Flown flights with a breakdown delayed by each cause (value > 0).
WITH b AS (
  SELECT * FROM flight_records
  WHERE cancelled IS DISTINCT FROM 1
    AND (air_system_delay IS NOT NULL OR security_delay IS NOT NULL OR airline_delay IS NOT NULL
         OR late_aircraft_delay IS NOT NULL OR weather_delay IS NOT NULL))
SELECT 'air_system_delay' AS cause, CAST(count_if(air_system_delay > 0) AS BIGINT) AS flights FROM b
UNION ALL SELECT 'security_delay', CAST(count_if(security_delay > 0) AS BIGINT) FROM b
UNION ALL SELECT 'airline_delay', CAST(count_if(airline_delay > 0) AS BIGINT) FROM b
UNION ALL SELECT 'late_aircraft_delay', CAST(count_if(late_aircraft_delay > 0) AS BIGINT) FROM b
UNION ALL SELECT 'weather_delay', CAST(count_if(weather_delay > 0) AS BIGINT) FROM b
