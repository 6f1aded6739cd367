-- Dictionary codes listed with two or more distinct names, and the name kept.
SELECT 'airports' AS dictionary, code, CAST(count(DISTINCT name) AS BIGINT) AS names, max(name) AS chosen_name
FROM airports GROUP BY code HAVING count(DISTINCT name) >= 2
UNION ALL
SELECT 'airlines', code, CAST(count(DISTINCT name) AS BIGINT), max(name)
FROM airlines GROUP BY code HAVING count(DISTINCT name) >= 2
