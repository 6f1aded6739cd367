-- One row per replayed month: the journal range after the step, the month's flown rows and the stored airport total.
WITH per_period AS (
  SELECT year * 100 + month AS period, count(*) AS rows
  FROM flight_records WHERE cancelled IS DISTINCT FROM 1
  GROUP BY year * 100 + month)
SELECT CAST(row_number() OVER (ORDER BY period) AS INTEGER) AS step,
       CAST(min(period) OVER () AS INTEGER) AS first_period,
       CAST(period AS INTEGER) AS last_period,
       CAST(rows AS BIGINT) AS added_rows,
       CAST(2 * sum(rows) OVER (ORDER BY period) AS BIGINT) AS airport_total
FROM per_period
