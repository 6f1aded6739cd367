-- Top 10 carriers by flown flights that took no longer than scheduled.
WITH counts AS (
  SELECT airline, count(*) AS flights FROM flight_records
  WHERE cancelled IS DISTINCT FROM 1 AND elapsed_time <= scheduled_time
  GROUP BY airline),
names AS (SELECT code, max(name) AS name FROM airlines GROUP BY code)
SELECT airline, coalesce(name, 'Unknown code (' || airline || ')') AS airline_name,
       CAST(flights AS BIGINT) AS flights
FROM counts LEFT JOIN names ON code = airline
ORDER BY flights DESC, airline LIMIT 10
