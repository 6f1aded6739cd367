-- Flown flights no longer than scheduled for every carrier code, no limit.
SELECT airline, CAST(count(*) AS BIGINT) AS flights FROM flight_records
WHERE cancelled IS DISTINCT FROM 1 AND elapsed_time <= scheduled_time
GROUP BY airline
