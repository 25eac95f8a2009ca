{{sales_rows}},
kpis AS (
    SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS total_amount,
           count(*) AS order_count,
           CASE WHEN count(amount) > 0 THEN CAST(sum(amount) AS DOUBLE) / count(amount) END AS mean_amount,
           CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity
    FROM selected
)
