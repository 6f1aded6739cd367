-- Per carrier and month: flown flights with known durations, those no longer than scheduled and their share.
SELECT airline, (year * 100 + month)::INT AS period, count(*) AS flights,
       count_if(elapsed_time <= scheduled_time)::BIGINT AS on_time_flights,
       count_if(elapsed_time <= scheduled_time)::DOUBLE / count(*) AS on_time_share
FROM flight_records
WHERE cancelled IS DISTINCT FROM 1 AND elapsed_time IS NOT NULL AND scheduled_time IS NOT NULL
GROUP BY ALL
