SELECT order_date, coalesce(strftime(CAST({{order_ts}} AS TIMESTAMP), '%Y-%m'), 'NaT') AS month
FROM (SELECT DISTINCT order_date FROM order_lines)
