-- Every (origin, destination) ranked by on-time departures, with destinations per origin.
WITH pairs AS (
  SELECT origin, dest, count(*) AS departures FROM flight_records
  WHERE cancelled IS DISTINCT FROM 1 AND departure_delay <= 0
  GROUP BY origin, dest)
SELECT origin, dest, CAST(departures AS BIGINT) AS departures,
       CAST(rank() OVER (PARTITION BY origin ORDER BY departures DESC) AS BIGINT) AS rank,
       CAST(count(*) OVER (PARTITION BY origin) AS BIGINT) AS destinations
FROM pairs
