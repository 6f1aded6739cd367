-- Per route: flown flights with a known departure delay, on-time departures and their share.
SELECT origin, dest, count(*) AS flights, count_if(departure_delay <= 0)::BIGINT AS on_time_departures,
       count_if(departure_delay <= 0)::DOUBLE / count(*) AS on_time_share
FROM flight_records
WHERE cancelled IS DISTINCT FROM 1 AND departure_delay IS NOT NULL
GROUP BY origin, dest
