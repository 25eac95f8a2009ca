WITH {{top_brands}}
SELECT brand, sales FROM top_brands ORDER BY sales ASC, brand DESC
