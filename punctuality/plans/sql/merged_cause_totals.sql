-- Per cause, delayed flights and minutes over stored and new breakdowns.
WITH mark AS (SELECT coalesce(max(TRY_CAST(last_year AS INTEGER) * 100 + TRY_CAST(last_month AS INTEGER)), 0) AS mark FROM run_journal),
new AS (SELECT f.* FROM flight_records f, mark WHERE f.cancelled IS DISTINCT FROM 1 AND f.year * 100 + f.month > mark.mark),
b AS (
  SELECT air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay FROM cause_history
  UNION ALL
  SELECT air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay FROM new
  WHERE air_system_delay IS NOT NULL OR security_delay IS NOT NULL OR airline_delay IS NOT NULL
     OR late_aircraft_delay IS NOT NULL OR weather_delay IS NOT NULL)
SELECT 'air_system_delay' AS cause, CAST(count_if(air_system_delay > 0) AS BIGINT) AS flights,
       CAST(coalesce(sum(air_system_delay), 0) AS BIGINT) AS minutes, CAST(count(*) AS BIGINT) AS breakdowns FROM b
UNION ALL SELECT 'security_delay', count_if(security_delay > 0), coalesce(sum(security_delay), 0), count(*) FROM b
UNION ALL SELECT 'airline_delay', count_if(airline_delay > 0), coalesce(sum(airline_delay), 0), count(*) FROM b
UNION ALL SELECT 'late_aircraft_delay', count_if(late_aircraft_delay > 0), coalesce(sum(late_aircraft_delay), 0), count(*) FROM b
UNION ALL SELECT 'weather_delay', count_if(weather_delay > 0), coalesce(sum(weather_delay), 0), count(*) FROM b
