{{sales_rows}},
top_brands AS (
    SELECT brand, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS sales
    FROM selected WHERE brand IS NOT NULL
    GROUP BY brand
    ORDER BY sales DESC, brand
    LIMIT 10
)
