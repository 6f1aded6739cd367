-- Flown rows at or before the journal's mark, per month and archive.
WITH mark AS (SELECT coalesce(max(TRY_CAST(last_year AS INTEGER) * 100 + TRY_CAST(last_month AS INTEGER)), 0) AS mark FROM run_journal)
SELECT CAST(f.year * 100 + f.month AS INTEGER) AS period, f.archive, CAST(count(*) AS BIGINT) AS skipped_rows
FROM flight_records f, mark
WHERE f.cancelled IS DISTINCT FROM 1 AND f.year * 100 + f.month <= mark.mark
GROUP BY ALL
