-- On-time arrivals per weekday in each month.
SELECT CAST(year * 100 + month AS INTEGER) AS period, day_of_week,
       CASE day_of_week WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday'
         WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' WHEN 7 THEN 'Sunday'
       END AS day_name,
       CAST(count(*) AS BIGINT) AS flights
FROM flight_records
WHERE cancelled IS DISTINCT FROM 1 AND arrival_delay <= 0
GROUP BY ALL
