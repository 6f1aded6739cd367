-- Flown departures and arrivals per airport and month.
WITH f AS (SELECT *, year * 100 + month AS period FROM flight_records WHERE cancelled IS DISTINCT FROM 1),
e AS (SELECT period, origin AS airport, 1 AS dep, 0 AS arr FROM f
      UNION ALL SELECT period, dest, 0, 1 FROM f)
SELECT CAST(period AS INTEGER) AS period, airport, CAST(count(*) AS BIGINT) AS flights,
       CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals
FROM e GROUP BY period, airport
