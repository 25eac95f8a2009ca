SELECT product_id, count(*) AS row_count,
       count(DISTINCT (product_id, product_name, category, brand, supplier, unit_price, stock, updated_at)) AS versions,
       count(DISTINCT brand) AS brands
FROM product_master GROUP BY product_id HAVING count(*) > 1
