WITH {{region_share}}
SELECT region, printf('%.1f', share_pct) || '%' AS share_text FROM region_share ORDER BY region
