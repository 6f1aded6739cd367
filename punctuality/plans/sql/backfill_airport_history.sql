-- Airport counts rebuilt from flown rows of months already counted by the journal.
WITH mark AS (SELECT coalesce(max(TRY_CAST(last_year AS INTEGER) * 100 + TRY_CAST(last_month AS INTEGER)), 0) AS mark FROM run_journal),
c AS (SELECT f.* FROM flight_records f, mark WHERE f.cancelled IS DISTINCT FROM 1 AND f.year * 100 + f.month <= mark.mark)
SELECT airport, CAST(count(*) AS BIGINT) AS flights
FROM (SELECT origin AS airport FROM c UNION ALL SELECT dest FROM c) GROUP BY airport
