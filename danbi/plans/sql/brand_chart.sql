WITH {{top_brands}}
SELECT brand, sales, '₩' || printf('%.1f', CAST(sales AS DOUBLE) / 1e6) || 'M' AS sales_label
FROM top_brands ORDER BY sales ASC, brand DESC
