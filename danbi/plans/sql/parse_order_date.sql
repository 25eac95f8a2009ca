SELECT order_date, CAST({{order_ts}} AS TIMESTAMP) AS order_ts
FROM (SELECT DISTINCT order_date FROM order_lines)
