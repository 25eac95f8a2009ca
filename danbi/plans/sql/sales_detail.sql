WITH {{sales_rows}}
SELECT order_id, order_date, product_name, brand, region, status, quantity, amount FROM selected
