-- Per archive: rows, flown rows, month range and rows older than its last month.
WITH f AS (SELECT *, year * 100 + month AS period FROM flight_records),
a AS (SELECT archive, max(period) AS last_period FROM f GROUP BY archive)
SELECT f.archive, max(loaded_at) AS loaded_at, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(cancelled IS DISTINCT FROM 1) AS BIGINT) AS flown_rows,
       CAST(min(period) AS INTEGER) AS first_period, CAST(max(period) AS INTEGER) AS last_period,
       CAST(count_if(period < a.last_period) AS BIGINT) AS late_rows
FROM f JOIN a USING (archive) GROUP BY f.archive
