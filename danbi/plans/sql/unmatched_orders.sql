SELECT o.* FROM order_lines o
WHERE NOT EXISTS (SELECT 1 FROM product_master p WHERE p.product_id IS NOT DISTINCT FROM o.product_id)
