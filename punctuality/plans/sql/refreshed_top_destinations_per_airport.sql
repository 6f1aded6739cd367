-- Per origin, destinations ranked 1 to 10 over stored and new on-time departures.
WITH mark AS (SELECT coalesce(max(TRY_CAST(last_year AS INTEGER) * 100 + TRY_CAST(last_month AS INTEGER)), 0) AS mark FROM run_journal),
new AS (SELECT f.* FROM flight_records f, mark WHERE f.cancelled IS DISTINCT FROM 1 AND f.year * 100 + f.month > mark.mark),
parts AS (SELECT origin, dest FROM route_history
          UNION ALL SELECT origin, dest FROM new WHERE departure_delay <= 0),
pairs AS (SELECT origin, dest, count(*) AS departures FROM parts GROUP BY origin, dest),
ranked AS (SELECT *, rank() OVER (PARTITION BY origin ORDER BY departures DESC) AS rank FROM pairs),
ap AS (SELECT code, max(name) AS name FROM airports GROUP BY code)
SELECT origin, coalesce(a.name, 'Unknown code (' || origin || ')') AS origin_name,
       dest, coalesce(b.name, 'Unknown code (' || dest || ')') AS dest_name,
       CAST(rank AS BIGINT) AS rank, CAST(departures AS BIGINT) AS departures
FROM ranked LEFT JOIN ap a ON a.code = origin LEFT JOIN ap b ON b.code = dest
WHERE rank <= 10
