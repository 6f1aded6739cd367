-- All seven reports in Russian, each with its own length and direction.
WITH flown AS (SELECT * FROM flight_records WHERE cancelled IS DISTINCT FROM 1),
a AS (SELECT code, count(*) AS v FROM (SELECT origin AS code FROM flown UNION ALL SELECT dest FROM flown) GROUP BY code),
l AS (SELECT airline AS code, count(*) AS v FROM flown WHERE elapsed_time <= scheduled_time GROUP BY airline),
w AS (SELECT day_of_week AS code, count(*) AS v FROM flown WHERE arrival_delay <= 0 GROUP BY day_of_week),
c AS (SELECT origin AS airport, airline AS code, count(*) AS v FROM flown WHERE departure_delay <= 0 GROUP BY ALL),
d AS (SELECT origin AS airport, dest AS code, count(*) AS v FROM flown WHERE departure_delay <= 0 GROUP BY ALL),
m AS (
  SELECT c.cause, c.minutes FROM flown, LATERAL (VALUES
    ('air_system_delay', air_system_delay), ('security_delay', security_delay), ('airline_delay', airline_delay),
    ('late_aircraft_delay', late_aircraft_delay), ('weather_delay', weather_delay)) c(cause, minutes)
  UNION ALL SELECT unnest(['air_system_delay', 'security_delay', 'airline_delay', 'late_aircraft_delay', 'weather_delay']), 0),
names AS (SELECT code, max(name) AS name FROM airports GROUP BY code),
carriers AS (SELECT code, max(name) AS name FROM airlines GROUP BY code),
days AS (SELECT unnest(range(1, 8)) AS day, unnest(['понедельник', 'вторник', 'среда', 'четверг', 'пятница', 'суббота', 'воскресенье']) AS name),
ranked AS (
  SELECT 'top_airports' AS report, NULL AS airport, a.code, coalesce(name, 'Неизвестный код (' || a.code || ')') AS name,
         row_number() OVER (ORDER BY v DESC, a.code) AS rank, v AS value, 20 AS n FROM a LEFT JOIN names USING (code)
  UNION ALL
  SELECT 'top_on_time_airlines', NULL, l.code, coalesce(name, 'Неизвестный код (' || l.code || ')'),
         row_number() OVER (ORDER BY v ASC, l.code), v, 5 FROM l LEFT JOIN carriers USING (code)
  UNION ALL
  SELECT 'weekday_on_time_arrivals', NULL, CAST(w.code AS VARCHAR), name,
         row_number() OVER (ORDER BY v ASC, w.code), v, 9 FROM w LEFT JOIN days ON day = w.code WHERE w.code IS NOT NULL
  UNION ALL
  SELECT 'top_airlines_per_airport', c.airport, c.code, coalesce(name, 'Неизвестный код (' || c.code || ')'),
         rank() OVER (PARTITION BY airport ORDER BY v DESC), v, 3 FROM c LEFT JOIN carriers USING (code)
  UNION ALL
  SELECT 'top_destinations_per_airport', d.airport, d.code, coalesce(name, 'Неизвестный код (' || d.code || ')'),
         rank() OVER (PARTITION BY airport ORDER BY v ASC), v, 5 FROM d LEFT JOIN names USING (code)),
causes AS (
  SELECT cause, sum(CASE WHEN minutes > 0 THEN 1 ELSE 0 END) AS flights, sum(coalesce(minutes, 0)) AS minutes
  FROM m GROUP BY cause),
points AS (
  SELECT *, CASE WHEN total > 0 THEN (abs(minutes) * 20000 + total) // (2 * total) END AS bp
  FROM (SELECT *, sum(minutes) OVER () AS total FROM causes))
SELECT report, CASE report 
         WHEN 'top_airports' THEN 'Самые загруженные аэропорты: 20' 
         WHEN 'top_on_time_airlines' THEN 'Перевозчики с наименьшим числом рейсов в срок: 5' 
         WHEN 'top_airlines_per_airport' THEN 'Главные перевозчики каждого аэропорта: 3' 
         WHEN 'top_destinations_per_airport' THEN 'Самые редкие направления из каждого аэропорта: 5' 
         WHEN 'weekday_on_time_arrivals' THEN 'Дни недели по прилётам без опоздания, от меньшего' END AS title,
       airport, code, name, rank, CAST(value AS BIGINT) AS value, NULL AS share FROM ranked WHERE rank <= n
UNION ALL
SELECT 'delay_cause_counts', 'Рейсы, задержанные по каждой причине', NULL, cause, NULL, NULL, CAST(flights AS BIGINT), NULL FROM causes
UNION ALL
SELECT 'delay_cause_shares', 'Доля каждой причины в минутах задержек', NULL, cause, NULL, NULL, CAST(minutes AS BIGINT),
       CASE WHEN minutes < 0 AND bp > 0 THEN '-' ELSE '' END || CAST(bp // 100 AS VARCHAR) || '.'
       || lpad(CAST(bp % 100 AS VARCHAR), 2, '0') || '%' FROM points
