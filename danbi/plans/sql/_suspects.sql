suspects AS (
    SELECT source_file, sheet_row, order_id, o.product_id, quantity, amount, CAST(abs(quantity) * price AS DECIMAL(38,2)) AS list_amount
    FROM once o JOIN (SELECT product_id, max(unit_price) AS price FROM product_master GROUP BY product_id) p ON o.product_id = p.product_id
    WHERE abs(quantity) * price > 0 AND abs(amount) > 10 * abs(quantity) * price
)
