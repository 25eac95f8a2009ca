WITH {{sales_rows}}
SELECT count(*) > 0 AS has_rows
FROM sales WHERE category IN ('식품') AND region IN ('서울') AND status IS NOT NULL
