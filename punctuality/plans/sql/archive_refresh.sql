-- The seven reports over stored history and the new months of accepted archive lines.
WITH prepared AS (
  SELECT archive, entry, line_no, line, loaded_at,
         starts_with(line, chr(65279)) AS bom,
         ends_with(line, chr(13)) AS crlf,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS no_cr
  FROM archive_lines),
texts AS (
  SELECT *, CASE WHEN line_no = 1 AND starts_with(no_cr, chr(65279)) THEN substr(no_cr, 2) ELSE no_cr END AS text
  FROM prepared),
split AS (
  SELECT *, regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raw_fields FROM texts),
fields AS (
  SELECT *, list_transform(raw_fields, lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                             THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fs
  FROM split),
classified AS (
  SELECT *,
    CASE WHEN text = '' THEN 'blank'
         WHEN fs[1] = 'YEAR' THEN 'header'
         WHEN len(fs) >= 25 AND regexp_matches(trim(fs[1]), '^-?[0-9]+$')
              AND regexp_matches(trim(fs[2]), '^-?[0-9]+$') AND regexp_matches(trim(fs[25]), '^-?[0-9]+$')
           THEN 'accepted'
         ELSE 'rejected' END AS kind
  FROM fields),
typed AS (
  SELECT archive, entry, line_no,
         CASE WHEN regexp_matches(trim(fs[1]), '^-?[0-9]+$') THEN TRY_CAST(trim(fs[1]) AS INTEGER) END AS year,
         CASE WHEN regexp_matches(trim(fs[2]), '^-?[0-9]+$') THEN TRY_CAST(trim(fs[2]) AS INTEGER) END AS month,
         CASE WHEN regexp_matches(trim(fs[3]), '^-?[0-9]+$') THEN TRY_CAST(trim(fs[3]) AS INTEGER) END AS day,
         CASE WHEN regexp_matches(trim(fs[4]), '^-?[0-9]+$') THEN TRY_CAST(trim(fs[4]) AS INTEGER) END AS day_of_week,
         fs[5] AS airline,
         CASE WHEN regexp_matches(trim(fs[6]), '^-?[0-9]+$') THEN TRY_CAST(trim(fs[6]) AS INTEGER) END AS flight_number,
         fs[8] AS origin,
         fs[9] AS dest,
         CASE WHEN regexp_matches(trim(fs[12]), '^-?[0-9]+$') THEN TRY_CAST(trim(fs[12]) AS INTEGER) END AS departure_delay,
         CASE WHEN regexp_matches(trim(fs[15]), '^-?[0-9]+$') THEN TRY_CAST(trim(fs[15]) AS INTEGER) END AS scheduled_time,
         CASE WHEN regexp_matches(trim(fs[16]), '^-?[0-9]+$') THEN TRY_CAST(trim(fs[16]) AS INTEGER) END AS elapsed_time,
         CASE WHEN regexp_matches(trim(fs[23]), '^-?[0-9]+$') THEN TRY_CAST(trim(fs[23]) AS INTEGER) END AS arrival_delay,
         CASE WHEN regexp_matches(trim(fs[25]), '^-?[0-9]+$') THEN TRY_CAST(trim(fs[25]) AS INTEGER) END AS cancelled,
         CASE WHEN regexp_matches(trim(fs[27]), '^-?[0-9]+$') THEN TRY_CAST(trim(fs[27]) AS BIGINT) END AS air_system_delay,
         CASE WHEN regexp_matches(trim(fs[28]), '^-?[0-9]+$') THEN TRY_CAST(trim(fs[28]) AS BIGINT) END AS security_delay,
         CASE WHEN regexp_matches(trim(fs[29]), '^-?[0-9]+$') THEN TRY_CAST(trim(fs[29]) AS BIGINT) END AS airline_delay,
         CASE WHEN regexp_matches(trim(fs[30]), '^-?[0-9]+$') THEN TRY_CAST(trim(fs[30]) AS BIGINT) END AS late_aircraft_delay,
         CASE WHEN regexp_matches(trim(fs[31]), '^-?[0-9]+$') THEN TRY_CAST(trim(fs[31]) AS BIGINT) END AS weather_delay,
         loaded_at
  FROM classified WHERE kind = 'accepted'),
new AS (
  SELECT * FROM typed WHERE cancelled IS DISTINCT FROM 1 AND year * 100 + month > (SELECT coalesce(max(CAST(last_year AS INTEGER) * 100 + CAST(last_month AS INTEGER)), 0) FROM run_journal)),
a AS (
  SELECT code, sum(v) AS v FROM (SELECT airport AS code, flights AS v FROM airport_history
    UNION ALL SELECT origin, 1 FROM new UNION ALL SELECT dest, 1 FROM new) GROUP BY code),
l AS (
  SELECT code, sum(v) AS v FROM (SELECT airline AS code, flights AS v FROM airline_history
    UNION ALL SELECT airline, 1 FROM new WHERE elapsed_time <= scheduled_time) GROUP BY code),
w AS (
  SELECT code, sum(v) AS v FROM (SELECT CAST(day_of_week AS INTEGER) AS code, flights AS v FROM weekday_history
    UNION ALL SELECT day_of_week, 1 FROM new WHERE arrival_delay <= 0) GROUP BY code),
c AS (
  SELECT airport, code, count(*) AS v FROM (SELECT airport, airline AS code FROM carrier_history
    UNION ALL SELECT origin, airline FROM new WHERE departure_delay <= 0) GROUP BY ALL),
d AS (
  SELECT airport, code, count(*) AS v FROM (SELECT origin AS airport, dest AS code FROM route_history
    UNION ALL SELECT origin, dest FROM new WHERE departure_delay <= 0) GROUP BY ALL),
new_causes AS (
  SELECT c.cause, c.minutes FROM new, LATERAL (VALUES
    ('air_system_delay', air_system_delay), ('security_delay', security_delay), ('airline_delay', airline_delay),
    ('late_aircraft_delay', late_aircraft_delay), ('weather_delay', weather_delay)) c(cause, minutes)
  UNION ALL SELECT unnest(['air_system_delay', 'security_delay', 'airline_delay', 'late_aircraft_delay', 'weather_delay']), 0),
cause_history_causes AS (
  SELECT c.cause, c.minutes FROM cause_history, LATERAL (VALUES
    ('air_system_delay', air_system_delay), ('security_delay', security_delay), ('airline_delay', airline_delay),
    ('late_aircraft_delay', late_aircraft_delay), ('weather_delay', weather_delay)) c(cause, minutes)
  UNION ALL SELECT unnest(['air_system_delay', 'security_delay', 'airline_delay', 'late_aircraft_delay', 'weather_delay']), 0),
m AS (SELECT * FROM new_causes UNION ALL SELECT * FROM cause_history_causes),
names AS (SELECT code, max(name) AS name FROM airports GROUP BY code),
carriers AS (SELECT code, max(name) AS name FROM airlines GROUP BY code),
days AS (SELECT unnest(range(1, 8)) AS day, unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']) AS name),
ranked AS (
  SELECT 'top_airports' AS report, NULL AS airport, a.code, coalesce(name, 'Unknown code (' || a.code || ')') AS name,
         row_number() OVER (ORDER BY v DESC, a.code) AS rank, v AS value, 10 AS n FROM a LEFT JOIN names USING (code)
  UNION ALL
  SELECT 'top_on_time_airlines', NULL, l.code, coalesce(name, 'Unknown code (' || l.code || ')'),
         row_number() OVER (ORDER BY v DESC, l.code), v, 10 FROM l LEFT JOIN carriers USING (code)
  UNION ALL
  SELECT 'weekday_on_time_arrivals', NULL, CAST(w.code AS VARCHAR), name,
         row_number() OVER (ORDER BY v DESC, w.code), v, 9 FROM w LEFT JOIN days ON day = w.code WHERE w.code IS NOT NULL
  UNION ALL
  SELECT 'top_airlines_per_airport', c.airport, c.code, coalesce(name, 'Unknown code (' || c.code || ')'),
         rank() OVER (PARTITION BY airport ORDER BY v DESC), v, 10 FROM c LEFT JOIN carriers USING (code)
  UNION ALL
  SELECT 'top_destinations_per_airport', d.airport, d.code, coalesce(name, 'Unknown code (' || d.code || ')'),
         rank() OVER (PARTITION BY airport ORDER BY v DESC), v, 10 FROM d LEFT JOIN names USING (code)),
causes AS (
  SELECT cause, sum(CASE WHEN minutes > 0 THEN 1 ELSE 0 END) AS flights, sum(coalesce(minutes, 0)) AS minutes
  FROM m GROUP BY cause),
points AS (
  SELECT *, CASE WHEN total > 0 THEN (abs(minutes) * 20000 + total) // (2 * total) END AS bp
  FROM (SELECT *, sum(minutes) OVER () AS total FROM causes))
SELECT report, airport, code, name, rank, CAST(value AS BIGINT) AS value, NULL AS share FROM ranked WHERE rank <= n
UNION ALL
SELECT 'delay_cause_counts', NULL, cause, NULL, NULL, CAST(flights AS BIGINT), NULL FROM causes
UNION ALL
SELECT 'delay_cause_shares', NULL, cause, NULL, NULL, CAST(minutes AS BIGINT),
       CASE WHEN minutes < 0 AND bp > 0 THEN '-' ELSE '' END || CAST(bp // 100 AS VARCHAR) || '.'
       || lpad(CAST(bp % 100 AS VARCHAR), 2, '0') || '%' FROM points
