-- Stored airport counts plus departures and arrivals of flown months after the mark.
WITH mark AS (SELECT coalesce(max(TRY_CAST(last_year AS INTEGER) * 100 + TRY_CAST(last_month AS INTEGER)), 0) AS mark FROM run_journal),
new AS (SELECT f.* FROM flight_records f, mark WHERE f.cancelled IS DISTINCT FROM 1 AND f.year * 100 + f.month > mark.mark),
parts AS (SELECT airport, flights FROM airport_history
          UNION ALL SELECT origin, 1 FROM new UNION ALL SELECT dest, 1 FROM new)
SELECT airport, CAST(sum(flights) AS BIGINT) AS flights FROM parts GROUP BY airport
