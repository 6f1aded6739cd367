-- Arrived flights of each month times the growth that older months showed from its age on.
WITH flown AS (
  SELECT year * 100 + month AS period, year * 12 + month AS m, year(loaded_at) * 12 + month(loaded_at) AS a
  FROM flight_records WHERE cancelled IS DISTINCT FROM 1),
lags AS (SELECT period, greatest(a - m, 0) AS lag, greatest((SELECT max(a) FROM flown) - m, 0) AS age FROM flown),
months AS (SELECT period, age, count(*) AS arrived FROM lags GROUP BY ALL),
growth AS (
  SELECT k, CASE WHEN count(*) FILTER (lag <= k) = 0 THEN 1.0::DOUBLE
                 ELSE count(*) FILTER (lag <= k + 1) / count(*) FILTER (lag <= k) END AS g
  FROM lags, (SELECT unnest(range(0, (SELECT max(age) FROM lags))) AS k) WHERE age > k GROUP BY k)
SELECT period, arrived AS arrived_flights, arrived * coalesce(product(g), 1.0) AS expected_flights,
       1 / coalesce(product(g), 1.0) AS completeness
FROM months LEFT JOIN growth ON k >= age GROUP BY period, arrived
