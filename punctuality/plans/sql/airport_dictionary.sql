-- One name per airport code: the greatest in code-point order.
SELECT code, max(name) AS name FROM airports GROUP BY code
