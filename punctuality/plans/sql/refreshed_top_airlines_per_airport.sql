-- Per origin, carriers ranked 1 to 10 over stored and new on-time departures.
WITH mark AS (SELECT coalesce(max(TRY_CAST(last_year AS INTEGER) * 100 + TRY_CAST(last_month AS INTEGER)), 0) AS mark FROM run_journal),
new AS (SELECT f.* FROM flight_records f, mark WHERE f.cancelled IS DISTINCT FROM 1 AND f.year * 100 + f.month > mark.mark),
parts AS (SELECT airport AS origin, airline FROM carrier_history
          UNION ALL SELECT origin, airline FROM new WHERE departure_delay <= 0),
pairs AS (SELECT origin, airline, count(*) AS departures FROM parts GROUP BY origin, airline),
ranked AS (SELECT *, rank() OVER (PARTITION BY origin ORDER BY departures DESC) AS rank FROM pairs),
ap AS (SELECT code, max(name) AS name FROM airports GROUP BY code),
al AS (SELECT code, max(name) AS name FROM airlines GROUP BY code)
SELECT origin, coalesce(ap.name, 'Unknown code (' || origin || ')') AS origin_name,
       airline, coalesce(al.name, 'Unknown code (' || airline || ')') AS airline_name,
       CAST(rank AS BIGINT) AS rank, CAST(departures AS BIGINT) AS departures
FROM ranked LEFT JOIN ap ON ap.code = origin LEFT JOIN al ON al.code = airline
WHERE rank <= 10
