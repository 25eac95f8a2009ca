WITH {{sales_rows}}
SELECT status, category, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS sales
FROM selected GROUP BY status, category ORDER BY status, category
