SELECT product_id, product_name, category, brand, supplier, unit_price, stock
FROM product_master
