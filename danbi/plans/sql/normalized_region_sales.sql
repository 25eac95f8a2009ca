WITH {{sales_rows}},
folded AS (
    SELECT CASE WHEN length(split_part(trim(region), ' ', 1)) > 0 THEN
               coalesce(map_extract_value(MAP {
                   '서울특별시': '서울', '부산광역시': '부산', '대구광역시': '대구', '인천광역시': '인천',
                   '광주광역시': '광주', '대전광역시': '대전', '울산광역시': '울산', '세종특별자치시': '세종',
                   '경기도': '경기', '강원도': '강원', '강원특별자치도': '강원', '충청북도': '충북', '충청남도': '충남',
                   '전라북도': '전북', '전북특별자치도': '전북', '전라남도': '전남', '경상북도': '경북', '경상남도': '경남',
                   '제주특별자치도': '제주', '제주도': '제주'}, split_part(trim(region), ' ', 1)),
                        split_part(trim(region), ' ', 1)) END AS region,
           amount
    FROM selected
)
SELECT region, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS sales, count(*) AS row_count
FROM folded WHERE region IS NOT NULL GROUP BY region ORDER BY region
