WITH {{product_sales}}
SELECT rank, product_name, category, brand, supplier, sales, order_count, total_quantity
FROM product_ranked ORDER BY rank
