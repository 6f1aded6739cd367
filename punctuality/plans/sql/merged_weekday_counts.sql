-- Stored weekday counts plus new flown on-time arrivals.
WITH mark AS (SELECT coalesce(max(TRY_CAST(last_year AS INTEGER) * 100 + TRY_CAST(last_month AS INTEGER)), 0) AS mark FROM run_journal),
new AS (SELECT f.* FROM flight_records f, mark WHERE f.cancelled IS DISTINCT FROM 1 AND f.year * 100 + f.month > mark.mark),
parts AS (SELECT TRY_CAST(day_of_week AS INTEGER) AS day_of_week, flights FROM weekday_history
          UNION ALL SELECT day_of_week, 1 FROM new WHERE arrival_delay <= 0)
SELECT day_of_week, CAST(sum(flights) AS BIGINT) AS flights FROM parts GROUP BY day_of_week
