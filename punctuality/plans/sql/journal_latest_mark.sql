-- The journal's high-water mark and the first month of the lines holding it.
WITH j AS (
  SELECT TRY_CAST(first_year AS INTEGER) * 100 + TRY_CAST(first_month AS INTEGER) AS first_period,
         TRY_CAST(last_year AS INTEGER) * 100 + TRY_CAST(last_month AS INTEGER) AS last_period
  FROM run_journal),
m AS (SELECT max(last_period) AS last_period, count(*) AS journal_lines FROM j)
SELECT CAST(coalesce((SELECT min(first_period) FROM j WHERE j.last_period = m.last_period), 0) AS INTEGER) AS first_period,
       CAST(coalesce(m.last_period, 0) AS INTEGER) AS last_period,
       CAST(m.journal_lines AS BIGINT) AS journal_lines
FROM m
