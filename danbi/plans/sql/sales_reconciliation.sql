WITH numbered AS (
    SELECT *, row_number() OVER () AS order_row,
           row_number() OVER (PARTITION BY source_file, sheet_row ORDER BY loaded_at NULLS FIRST, amount NULLS FIRST) AS load
    FROM order_lines
),
joined AS (
    SELECT o.*, p.category, p.matched, row_number() OVER (PARTITION BY o.order_row) AS match
    FROM numbered o
    LEFT JOIN (SELECT *, TRUE AS matched FROM product_master) p ON o.product_id IS NOT DISTINCT FROM p.product_id
)
SELECT source_file,
       CAST(coalesce(sum(amount) FILTER (match = 1 AND load = 1), 0) AS DECIMAL(38, 2)) AS order_amount,
       CAST(coalesce(sum(amount) FILTER (match = 1 AND load > 1), 0) AS DECIMAL(38, 2)) AS repeat_amount,
       CAST(coalesce(sum(amount) FILTER (match > 1), 0) AS DECIMAL(38, 2)) AS duplicate_product_amount,
       CAST(coalesce(sum(amount) FILTER (matched IS NULL), 0) AS DECIMAL(38, 2)) AS unmatched_amount,
       CAST(coalesce(sum(amount) FILTER (matched AND (category IS NULL OR region IS NULL OR status IS NULL)), 0) AS DECIMAL(38, 2)) AS missing_value_amount,
       CAST(coalesce(sum(amount) FILTER (category IS NOT NULL AND region IS NOT NULL AND status IS NOT NULL), 0) AS DECIMAL(38, 2)) AS dashboard_amount
FROM joined
GROUP BY source_file
