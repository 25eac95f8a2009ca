WITH {{sales_rows}}
SELECT * FROM sales
WHERE category IN ('식품', '뷰티') AND region IN ('서울', '부산 ') AND status IS NOT NULL
