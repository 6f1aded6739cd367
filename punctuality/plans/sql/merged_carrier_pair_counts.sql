-- Stored per-airport carrier departures plus new on-time departures, as counts.
WITH mark AS (SELECT coalesce(max(TRY_CAST(last_year AS INTEGER) * 100 + TRY_CAST(last_month AS INTEGER)), 0) AS mark FROM run_journal),
new AS (SELECT f.* FROM flight_records f, mark WHERE f.cancelled IS DISTINCT FROM 1 AND f.year * 100 + f.month > mark.mark),
parts AS (SELECT airport, airline FROM carrier_history
          UNION ALL SELECT origin, airline FROM new WHERE departure_delay <= 0)
SELECT airport, airline, CAST(count(*) AS BIGINT) AS departures FROM parts GROUP BY airport, airline
