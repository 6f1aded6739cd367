-- Stored one-row-per-departure carrier history as counts per (airport, carrier).
SELECT airport, airline, CAST(count(*) AS BIGINT) AS departures FROM carrier_history GROUP BY airport, airline
