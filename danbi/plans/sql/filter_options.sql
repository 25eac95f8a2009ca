WITH {{sales_rows}}
SELECT DISTINCT 'category' AS dimension, category AS value FROM sales WHERE category IS NOT NULL
UNION ALL
SELECT DISTINCT 'region', region FROM sales WHERE region IS NOT NULL
UNION ALL
SELECT DISTINCT 'status', status FROM sales WHERE status IS NOT NULL
ORDER BY dimension, value
