SELECT order_id, customer_id, product_id, CAST({{order_ts}} AS TIMESTAMP) AS order_ts,
       quantity, amount, region, status
FROM order_lines
