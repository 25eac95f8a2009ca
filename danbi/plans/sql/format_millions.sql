WITH {{sales_rows}}
SELECT category, sales, '₩' || printf('%.1f', CAST(sales AS DOUBLE) / 1e6) || 'M' AS sales_label
FROM (SELECT category, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS sales FROM selected GROUP BY category)
ORDER BY sales DESC, category
