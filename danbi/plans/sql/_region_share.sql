{{sales_rows}},
regions AS (
    SELECT region, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS sales
    FROM selected GROUP BY region
),
region_share AS (
    SELECT region, sales,
           CASE WHEN sum(sales) OVER () <> 0
                THEN CAST(sales AS DOUBLE) / CAST(sum(sales) OVER () AS DOUBLE) * 100.0 END AS share_pct
    FROM regions
)
