WITH {{sales_rows}}
SELECT month, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS sales
FROM selected GROUP BY month ORDER BY month
