-- Per origin, carriers ranked 1 to 10 from the fewest on-time departures, ties kept.
WITH pairs AS (
  SELECT origin, airline, count(*) AS departures FROM flight_records
  WHERE cancelled IS DISTINCT FROM 1 AND departure_delay <= 0
  GROUP BY origin, airline),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY origin ORDER BY departures ASC) AS rank FROM pairs),
ap AS (SELECT code, max(name) AS name FROM airports GROUP BY code),
al AS (SELECT code, max(name) AS name FROM airlines GROUP BY code)
SELECT origin, coalesce(ap.name, 'Unknown code (' || origin || ')') AS origin_name,
       airline, coalesce(al.name, 'Unknown code (' || airline || ')') AS airline_name,
       CAST(rank AS BIGINT) AS rank, CAST(departures AS BIGINT) AS departures
FROM ranked LEFT JOIN ap ON ap.code = origin LEFT JOIN al ON al.code = airline
WHERE rank <= 10
