WITH {{once}},
active AS (
    SELECT customer_id, date_trunc('month', CAST({{order_ts}} AS TIMESTAMP)) AS month, amount FROM once WHERE customer_id IS NOT NULL
),
firsts AS (
    SELECT customer_id, min(month) AS first FROM active WHERE month IS NOT NULL GROUP BY customer_id
),
sizes AS (
    SELECT first, count(*) AS cohort_size FROM firsts GROUP BY first
)
SELECT strftime(first, '%Y-%m') AS cohort, CAST(datediff('month', first, month) AS INTEGER) AS months_since, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_id) AS customers, 100.0 * count(DISTINCT customer_id) / any_value(cohort_size) AS retention_pct,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS sales
FROM active JOIN firsts USING (customer_id) JOIN sizes USING (first) WHERE month IS NOT NULL
GROUP BY first, month
