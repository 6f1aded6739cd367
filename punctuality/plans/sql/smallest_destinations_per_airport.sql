-- Per origin, destinations ranked 1 to 10 from the fewest on-time departures, ties kept.
WITH pairs AS (
  SELECT origin, dest, count(*) AS departures FROM flight_records
  WHERE cancelled IS DISTINCT FROM 1 AND departure_delay <= 0
  GROUP BY origin, dest),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY origin ORDER BY departures ASC) AS rank FROM pairs),
ap AS (SELECT code, max(name) AS name FROM airports GROUP BY code)
SELECT origin, coalesce(a.name, 'Unknown code (' || origin || ')') AS origin_name,
       dest, coalesce(b.name, 'Unknown code (' || dest || ')') AS dest_name,
       CAST(rank AS BIGINT) AS rank, CAST(departures AS BIGINT) AS departures
FROM ranked LEFT JOIN ap a ON a.code = origin LEFT JOIN ap b ON b.code = dest
WHERE rank <= 10
