-- The journal line the main refresh appends: cumulative month range, Russian label and run date.
WITH j AS (
  SELECT TRY_CAST(first_year AS INTEGER) * 100 + TRY_CAST(first_month AS INTEGER) AS first_period,
         TRY_CAST(last_year AS INTEGER) * 100 + TRY_CAST(last_month AS INTEGER) AS last_period
  FROM run_journal),
m AS (SELECT coalesce(max(last_period), 0) AS mark FROM j),
prior AS (SELECT coalesce(min(j.first_period), 0) AS prior_first FROM j, m WHERE j.last_period = m.mark),
new AS (
  SELECT min(year * 100 + month) AS new_first, max(year * 100 + month) AS new_last
  FROM flight_records, m
  WHERE cancelled IS DISTINCT FROM 1 AND year * 100 + month > m.mark),
r AS (
  SELECT least(nullif(CASE WHEN m.mark > 0 THEN prior.prior_first ELSE 0 END, 0), nullif(new.new_first, 0)) AS f,
         greatest(nullif(m.mark, 0), nullif(new.new_last, 0)) AS l
  FROM m, prior, new),
names AS (SELECT ['январь', 'февраль', 'март', 'апрель', 'май', 'июнь', 'июль', 'август',
                  'сентябрь', 'октябрь', 'ноябрь', 'декабрь'] AS months)
SELECT names.months[CAST(f % 100 AS INTEGER)] || ' ' || CAST(f // 100 AS VARCHAR) || ' года - '
         || names.months[CAST(l % 100 AS INTEGER)] || ' ' || CAST(l // 100 AS VARCHAR) || ' года' AS collected,
       strftime(current_date, '%d.%m.%Y') AS processed,
       CAST(f % 100 AS INTEGER) AS first_month, CAST(f // 100 AS INTEGER) AS first_year,
       CAST(l % 100 AS INTEGER) AS last_month, CAST(l // 100 AS INTEGER) AS last_year
FROM r, names
WHERE f IS NOT NULL AND l IS NOT NULL
