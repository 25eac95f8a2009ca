flagged AS (
    SELECT o.*,
           EXISTS (SELECT 1 FROM product_master p WHERE p.product_id IS NOT DISTINCT FROM o.product_id) AS known,
           CAST({{order_ts}} AS TIMESTAMP) AS order_ts
    FROM order_lines o
),
problems AS (
    SELECT *, 'missing_product' AS problem FROM flagged WHERE product_id IS NULL
    UNION ALL SELECT *, 'unknown_product' FROM flagged WHERE NOT known
    UNION ALL SELECT *, 'bad_date' FROM flagged WHERE order_ts IS NULL
    UNION ALL SELECT *, 'missing_quantity' FROM flagged WHERE quantity IS NULL
    UNION ALL SELECT *, 'missing_amount' FROM flagged WHERE amount IS NULL
    UNION ALL SELECT *, 'missing_region' FROM flagged WHERE region IS NULL
    UNION ALL SELECT *, 'missing_status' FROM flagged WHERE status IS NULL
)
