-- First and last flown month and the number of distinct flown months.
SELECT CAST(min(year * 100 + month) AS INTEGER) AS first_period,
       CAST(max(year * 100 + month) AS INTEGER) AS last_period,
       CAST(count(DISTINCT year * 100 + month) AS BIGINT) AS periods
FROM flight_records WHERE cancelled IS DISTINCT FROM 1
