-- Per report, flown rows left out because a needed field is missing.
WITH f AS (SELECT * FROM flight_records WHERE cancelled IS DISTINCT FROM 1),
n AS (SELECT count(*) AS flown_rows FROM f),
x AS (
  SELECT 'top_on_time_airlines' AS report,
         count_if(elapsed_time IS NULL OR scheduled_time IS NULL) AS excluded FROM f
  UNION ALL SELECT 'departures_per_airport', count_if(departure_delay IS NULL) FROM f
  UNION ALL SELECT 'weekday_on_time_arrivals', count_if(arrival_delay IS NULL) FROM f
  UNION ALL SELECT 'delay_causes',
         count_if(air_system_delay IS NULL AND security_delay IS NULL AND airline_delay IS NULL
                  AND late_aircraft_delay IS NULL AND weather_delay IS NULL) FROM f)
SELECT report, CAST(flown_rows AS BIGINT) AS flown_rows, CAST(excluded AS BIGINT) AS excluded_rows,
       CAST(flown_rows - excluded AS BIGINT) AS usable_rows
FROM x, n
