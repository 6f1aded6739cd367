-- Distinct journal lines, typed, with how often each was written.
SELECT collected, TRY_CAST(strptime(processed, '%d.%m.%Y') AS DATE) AS processed_on,
       CAST(TRY_CAST(first_year AS INTEGER) * 100 + TRY_CAST(first_month AS INTEGER) AS INTEGER) AS first_period,
       CAST(TRY_CAST(last_year AS INTEGER) * 100 + TRY_CAST(last_month AS INTEGER) AS INTEGER) AS last_period,
       CAST(count(*) AS BIGINT) AS lines
FROM run_journal
GROUP BY collected, processed, first_month, first_year, last_month, last_year
