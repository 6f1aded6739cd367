-- The first journal line of a fresh installation and the stored airport total afterwards.
WITH new AS (
  SELECT min(year * 100 + month) AS f, max(year * 100 + month) AS l, count(*) AS n
  FROM flight_records WHERE cancelled IS DISTINCT FROM 1),
names AS (SELECT ['январь', 'февраль', 'март', 'апрель', 'май', 'июнь', 'июль', 'август',
                  'сентябрь', 'октябрь', 'ноябрь', 'декабрь'] AS months)
SELECT names.months[CAST(f % 100 AS INTEGER)] || ' ' || CAST(f // 100 AS VARCHAR) || ' года - '
         || names.months[CAST(l % 100 AS INTEGER)] || ' ' || CAST(l // 100 AS VARCHAR) || ' года' AS collected,
       CAST(f % 100 AS INTEGER) AS first_month, CAST(f // 100 AS INTEGER) AS first_year,
       CAST(l % 100 AS INTEGER) AS last_month, CAST(l // 100 AS INTEGER) AS last_year,
       CAST(2 * n AS BIGINT) AS airport_total
FROM new, names
WHERE f IS NOT NULL
