WITH {{sales_rows}},
added AS (
    SELECT month, strftime(loaded_at AT TIME ZONE 'UTC', '%Y-%m') AS load_month, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS added_sales
    FROM selected GROUP BY ALL
),
known AS (
    SELECT *, CAST(sum(added_sales) OVER (PARTITION BY month ORDER BY load_month) AS DECIMAL(38,2)) AS known_sales,
           sum(added_sales) OVER (PARTITION BY month) AS whole FROM added
)
SELECT month, load_month, added_sales, known_sales,
       CASE WHEN whole <> 0 THEN 100 * CAST(known_sales AS DOUBLE) / CAST(whole AS DOUBLE) END AS known_pct
FROM known
