WITH {{product_sales}}
SELECT rank, product_name, category, brand, supplier,
       '₩ ' || format('{:,.0f}', CAST(sales AS DOUBLE)) AS sales_text,
       order_count, total_quantity,
       printf('%.1f', share_pct) || '%' AS share_text
FROM product_ranked ORDER BY rank
