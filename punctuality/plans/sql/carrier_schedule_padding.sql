-- Timetables of each carrier against the median duration on the same routes.
WITH known AS (
  SELECT * FROM flight_records
  WHERE cancelled IS DISTINCT FROM 1 AND elapsed_time IS NOT NULL AND scheduled_time IS NOT NULL),
usual AS (SELECT origin, dest, median(elapsed_time) AS usual FROM known GROUP BY origin, dest)
SELECT airline, count(*) AS flights, count(*) FILTER (elapsed_time <= scheduled_time) AS on_time_flights,
       count(*) FILTER (elapsed_time <= usual) AS usual_time_flights, avg(scheduled_time - usual) AS mean_padding
FROM known JOIN usual USING (origin, dest) GROUP BY airline
