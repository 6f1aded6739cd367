-- Bottom 10 airports by flown departures plus arrivals, named from the airport dictionary.
WITH flown AS (SELECT * FROM flight_records WHERE cancelled IS DISTINCT FROM 1),
counts AS (
  SELECT airport, count(*) AS flights
  FROM (SELECT origin AS airport FROM flown UNION ALL SELECT dest FROM flown)
  GROUP BY airport),
names AS (SELECT code, max(name) AS name FROM airports GROUP BY code)
SELECT airport, coalesce(name, 'Unknown code (' || airport || ')') AS airport_name,
       CAST(flights AS BIGINT) AS flights
FROM counts LEFT JOIN names ON code = airport
ORDER BY flights ASC, airport LIMIT 10
