-- Weekdays by flown flights that arrived on time or early, Russian names.
SELECT day_of_week,
       CASE day_of_week WHEN 1 THEN 'понедельник' WHEN 2 THEN 'вторник' WHEN 3 THEN 'среда'
         WHEN 4 THEN 'четверг' WHEN 5 THEN 'пятница' WHEN 6 THEN 'суббота' WHEN 7 THEN 'воскресенье'
       END AS day_name,
       CAST(count(*) AS BIGINT) AS flights
FROM flight_records
WHERE cancelled IS DISTINCT FROM 1 AND arrival_delay <= 0
GROUP BY day_of_week
