WITH {{sales_rows}}
SELECT count(*) AS row_count, count(DISTINCT product_name) AS product_names FROM sales
