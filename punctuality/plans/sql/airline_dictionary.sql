-- One name per carrier code: the greatest in code-point order.
SELECT code, max(name) AS name FROM airlines GROUP BY code
