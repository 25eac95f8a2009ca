{{sales_rows}},
product_sales AS (
    SELECT product_name, category, brand, supplier,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS sales,
           count(quantity) AS order_count,
           CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity
    FROM selected
    WHERE product_name IS NOT NULL AND category IS NOT NULL AND brand IS NOT NULL AND supplier IS NOT NULL
    GROUP BY ALL
),
product_ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY sales DESC, product_name, category, brand, supplier) AS INTEGER) AS rank,
           *,
           CASE WHEN sum(sales) OVER () <> 0
                THEN CAST(sales AS DOUBLE) / CAST(sum(sales) OVER () AS DOUBLE) * 100.0 END AS share_pct
    FROM product_sales
)
