WITH {{sales_rows}}
SELECT region, sales, '₩ ' || format('{:,.0f}', CAST(sales AS DOUBLE)) AS sales_text
FROM (SELECT region, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS sales FROM selected GROUP BY region)
ORDER BY region
