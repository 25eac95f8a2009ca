WITH {{region_share}}
SELECT region, sales, share_pct FROM region_share ORDER BY region
