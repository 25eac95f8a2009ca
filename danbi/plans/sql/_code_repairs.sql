missing AS (
    SELECT product_id, count(*) AS row_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount,
           translate(trim(product_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS typed
    FROM order_lines WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_master WHERE product_id IS NOT NULL)
    GROUP BY product_id
),
known AS (
    SELECT DISTINCT product_id AS candidate, translate(trim(product_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code
    FROM product_master WHERE product_id IS NOT NULL
),
near AS (
    SELECT product_id, levenshtein(typed, code) AS distance, candidate FROM missing, known WHERE levenshtein(typed, code) <= 1
),
nearest AS (
    SELECT product_id, min(distance) AS distance, list(candidate ORDER BY candidate) AS candidates
    FROM near n WHERE distance = (SELECT min(distance) FROM near m WHERE m.product_id = n.product_id) GROUP BY product_id
),
code_repairs AS (
    SELECT m.product_id, CAST(n.distance AS INTEGER) AS distance, coalesce(n.candidates, []) AS candidates,
           CASE WHEN len(n.candidates) = 1 THEN n.candidates[1] END AS repaired_id, m.row_count, m.amount
    FROM missing m LEFT JOIN nearest n ON m.product_id = n.product_id
)
