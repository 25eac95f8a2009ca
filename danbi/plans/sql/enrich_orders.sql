SELECT o.order_id, o.customer_id, o.product_id, o.order_date, o.quantity, o.amount, o.region, o.status,
       o.source_file, o.sheet_row, o.loaded_at,
       p.product_name, p.category, p.brand, p.supplier, p.unit_price, p.stock, p.updated_at
FROM order_lines o
LEFT JOIN product_master p ON o.product_id IS NOT DISTINCT FROM p.product_id
