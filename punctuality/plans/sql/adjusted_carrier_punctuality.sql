-- On-time departures per carrier against those expected from the origin and month of each flight.
WITH known AS (
  SELECT *, CAST(departure_delay <= 0 AS INTEGER) AS on_time FROM flight_records
  WHERE cancelled IS DISTINCT FROM 1 AND departure_delay IS NOT NULL),
usual AS (SELECT *, avg(on_time) OVER (PARTITION BY origin, year, month) AS rate FROM known)
SELECT airline, count(*) AS flights, CAST(sum(on_time) AS BIGINT) AS on_time_departures,
       sum(rate) AS expected_departures, sum(on_time) / nullif(sum(rate), 0) AS ratio
FROM usual GROUP BY airline
