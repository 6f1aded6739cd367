-- Per month, the 10 carriers with most flown flights no longer than scheduled.
WITH c AS (
  SELECT year * 100 + month AS period, airline, count(*) AS flights FROM flight_records
  WHERE cancelled IS DISTINCT FROM 1 AND elapsed_time <= scheduled_time
  GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY period ORDER BY flights DESC, airline) AS position FROM c),
names AS (SELECT code, max(name) AS name FROM airlines GROUP BY code)
SELECT CAST(period AS INTEGER) AS period, CAST(position AS INTEGER) AS position, airline,
       coalesce(name, 'Unknown code (' || airline || ')') AS airline_name, CAST(flights AS BIGINT) AS flights
FROM r LEFT JOIN names ON code = airline WHERE position <= 10
