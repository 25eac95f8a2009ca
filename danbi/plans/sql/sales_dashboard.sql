WITH {{sales_rows}},
brands AS (
    SELECT brand, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS sales
    FROM selected WHERE brand IS NOT NULL GROUP BY brand ORDER BY sales DESC, brand LIMIT 10
)
SELECT 'category' AS report, category AS key1, CAST(NULL AS VARCHAR) AS key2, CAST(NULL AS VARCHAR) AS key3,
       CAST(NULL AS VARCHAR) AS key4, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS sales
FROM selected GROUP BY category
UNION ALL
SELECT 'region', region, NULL, NULL, NULL, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2))
FROM selected GROUP BY region
UNION ALL
SELECT 'month', month, NULL, NULL, NULL, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2))
FROM selected GROUP BY month
UNION ALL
SELECT 'brand_top10', brand, NULL, NULL, NULL, sales FROM brands
UNION ALL
SELECT 'status_category', status, category, NULL, NULL, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2))
FROM selected GROUP BY status, category
UNION ALL
SELECT 'product', product_name, category, brand, supplier, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2))
FROM selected
WHERE product_name IS NOT NULL AND category IS NOT NULL AND brand IS NOT NULL AND supplier IS NOT NULL
GROUP BY product_name, category, brand, supplier
