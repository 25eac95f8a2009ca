WITH {{order_problems}}
SELECT problem, count(*) AS row_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount
FROM problems GROUP BY problem ORDER BY problem
