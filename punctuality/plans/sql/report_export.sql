-- Rows written per exported report: each report whole, top 10 in descending order.
WITH flown AS (SELECT * FROM flight_records WHERE cancelled IS DISTINCT FROM 1),
airports_used AS (SELECT origin AS airport FROM flown UNION SELECT dest FROM flown),
carriers AS (
  SELECT origin, airline, count(*) AS departures FROM flown WHERE departure_delay <= 0 GROUP BY origin, airline),
routes AS (
  SELECT origin, dest, count(*) AS departures FROM flown WHERE departure_delay <= 0 GROUP BY origin, dest),
ranked_carriers AS (SELECT rank() OVER (PARTITION BY origin ORDER BY departures DESC) AS r FROM carriers),
ranked_routes AS (SELECT rank() OVER (PARTITION BY origin ORDER BY departures DESC) AS r FROM routes)
SELECT 'top_airports' AS report, CAST(least(10, (SELECT count(*) FROM airports_used)) AS BIGINT) AS rows
UNION ALL SELECT 'top_on_time_airlines',
  least(10, (SELECT count(DISTINCT airline) FROM flown WHERE elapsed_time <= scheduled_time))
UNION ALL SELECT 'top_airlines_per_airport', (SELECT count(*) FROM ranked_carriers WHERE r <= 10)
UNION ALL SELECT 'top_destinations_per_airport', (SELECT count(*) FROM ranked_routes WHERE r <= 10)
UNION ALL SELECT 'weekday_on_time_arrivals',
  (SELECT count(DISTINCT day_of_week) FROM flown WHERE arrival_delay <= 0)
UNION ALL SELECT 'delay_cause_counts', 5
UNION ALL SELECT 'delay_cause_shares', 5
