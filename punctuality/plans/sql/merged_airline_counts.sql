-- Stored carrier counts plus new flown flights no longer than scheduled.
WITH mark AS (SELECT coalesce(max(TRY_CAST(last_year AS INTEGER) * 100 + TRY_CAST(last_month AS INTEGER)), 0) AS mark FROM run_journal),
new AS (SELECT f.* FROM flight_records f, mark WHERE f.cancelled IS DISTINCT FROM 1 AND f.year * 100 + f.month > mark.mark),
parts AS (SELECT airline, flights FROM airline_history
          UNION ALL SELECT airline, 1 FROM new WHERE elapsed_time <= scheduled_time)
SELECT airline, CAST(sum(flights) AS BIGINT) AS flights FROM parts GROUP BY airline
