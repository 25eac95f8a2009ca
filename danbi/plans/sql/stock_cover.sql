WITH {{once}},
sold AS (
    SELECT product_id, sum(quantity) AS units FROM once
    WHERE CAST(CAST({{order_ts}} AS TIMESTAMP) AS DATE) BETWEEN DATE '2024-12-31' - 89 AND DATE '2024-12-31'
      AND (status IS NULL OR trim(status) NOT IN ('취소', '반품'))
    GROUP BY product_id
),
stocks AS (
    SELECT product_id, min(stock) AS stock FROM product_master p
    WHERE product_id IS NOT NULL AND updated_at = (SELECT max(updated_at) FROM product_master q WHERE q.product_id = p.product_id)
    GROUP BY product_id
)
SELECT s.product_id, stock, CAST(coalesce(units, 0) AS BIGINT) AS units_sold,
       CASE WHEN units > 0 THEN CAST(stock AS DOUBLE) * 90 / CAST(units AS DOUBLE) END AS days_left
FROM stocks s LEFT JOIN sold ON s.product_id = sold.product_id
