-- Stored one-row-per-departure destination history as counts per (origin, dest).
SELECT origin, dest, CAST(count(*) AS BIGINT) AS departures FROM route_history GROUP BY origin, dest
