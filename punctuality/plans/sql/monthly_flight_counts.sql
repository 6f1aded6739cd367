-- Every month present with all, flown and cancelled rows.
SELECT CAST(year * 100 + month AS INTEGER) AS period, year, month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(cancelled IS DISTINCT FROM 1) AS BIGINT) AS flown_rows,
       CAST(count_if(cancelled = 1) AS BIGINT) AS cancelled_rows
FROM flight_records GROUP BY year, month
