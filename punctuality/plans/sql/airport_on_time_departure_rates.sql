-- Per origin: flown flights with a known departure delay, on-time departures and their share.
WITH c AS (
  SELECT origin, count(*) AS flights, count_if(departure_delay <= 0) AS on_time
  FROM flight_records
  WHERE cancelled IS DISTINCT FROM 1 AND departure_delay IS NOT NULL
  GROUP BY origin),
names AS (SELECT code, max(name) AS name FROM airports GROUP BY code),
p AS (SELECT *, (on_time * 20000 + flights) // (2 * flights) AS bp FROM c)
SELECT origin, coalesce(name, 'Unknown code (' || origin || ')') AS origin_name,
       CAST(flights AS BIGINT) AS flights, CAST(on_time AS BIGINT) AS on_time_departures,
       CAST(bp // 100 AS VARCHAR) || '.' || lpad(CAST(bp % 100 AS VARCHAR), 2, '0') || '%' AS on_time_share
FROM p LEFT JOIN names ON code = origin
