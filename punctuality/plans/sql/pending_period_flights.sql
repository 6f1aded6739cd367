-- Months of flown flights after the journal's mark, with their row counts.
WITH mark AS (SELECT coalesce(max(TRY_CAST(last_year AS INTEGER) * 100 + TRY_CAST(last_month AS INTEGER)), 0) AS mark FROM run_journal),
new AS (SELECT f.* FROM flight_records f, mark WHERE f.cancelled IS DISTINCT FROM 1 AND f.year * 100 + f.month > mark.mark)
SELECT CAST(year * 100 + month AS INTEGER) AS period, CAST(count(*) AS BIGINT) AS flown_rows
FROM new GROUP BY year, month
