WITH {{sales_rows}}
SELECT CASE WHEN grouping(month) = 0 THEN 'month' WHEN grouping(product_name) = 0 THEN 'product'
            WHEN grouping(brand) = 0 THEN 'brand' ELSE 'total' END AS report,
       category, region, status, month, product_name, brand, supplier,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 2)) AS sales, count(*) AS row_count,
       count(amount) AS amount_count, count(quantity) AS quantity_count,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity
FROM selected
GROUP BY GROUPING SETS ((category, region, status), (category, region, status, month),
                        (category, region, status, brand), (category, region, status, product_name, brand, supplier))
HAVING (grouping(brand) = 1 OR brand IS NOT NULL)
   AND (grouping(product_name) = 1 OR (product_name IS NOT NULL AND supplier IS NOT NULL))
