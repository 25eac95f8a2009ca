WITH {{product_sales}}
SELECT product_name, category, brand, supplier, sales, order_count, total_quantity, share_pct
FROM product_ranked ORDER BY rank
