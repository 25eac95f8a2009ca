merged AS (
    SELECT o.order_id, o.customer_id, o.product_id, o.order_date, o.quantity, o.amount, o.region, o.status,
           o.source_file, o.sheet_row, o.loaded_at,
           p.product_name, p.category, p.brand, p.supplier, p.unit_price, p.stock, p.updated_at,
           CAST({{order_ts}} AS TIMESTAMP) AS order_ts
    FROM order_lines o
    LEFT JOIN product_master p ON o.product_id IS NOT DISTINCT FROM p.product_id
),
sales AS (
    SELECT *, coalesce(strftime(order_ts, '%Y-%m'), 'NaT') AS month FROM merged
),
selected AS (
    SELECT * FROM sales WHERE category IS NOT NULL AND region IS NOT NULL AND status IS NOT NULL
)
