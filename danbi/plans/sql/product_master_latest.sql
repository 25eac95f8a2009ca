SELECT product_id, product_name, category, brand, supplier, unit_price, stock, updated_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY product_id
        ORDER BY updated_at DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST,
                 brand DESC NULLS LAST, supplier DESC NULLS LAST, unit_price DESC NULLS LAST,
                 stock DESC NULLS LAST) AS rn
    FROM product_master
) WHERE rn = 1
