-- Per month, the 10 airports with most flown departures plus arrivals.
WITH f AS (SELECT *, year * 100 + month AS period FROM flight_records WHERE cancelled IS DISTINCT FROM 1),
c AS (SELECT period, airport, count(*) AS flights
      FROM (SELECT period, origin AS airport FROM f UNION ALL SELECT period, dest FROM f)
      GROUP BY period, airport),
r AS (SELECT *, row_number() OVER (PARTITION BY period ORDER BY flights DESC, airport) AS position FROM c),
names AS (SELECT code, max(name) AS name FROM airports GROUP BY code)
SELECT CAST(period AS INTEGER) AS period, CAST(position AS INTEGER) AS position, airport,
       coalesce(name, 'Unknown code (' || airport || ')') AS airport_name, CAST(flights AS BIGINT) AS flights
FROM r LEFT JOIN names ON code = airport WHERE position <= 10
