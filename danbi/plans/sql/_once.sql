once AS (
    SELECT * EXCLUDE (_n) FROM (SELECT *, row_number() OVER (PARTITION BY source_file, sheet_row ORDER BY loaded_at) AS _n FROM order_lines) WHERE _n = 1
)
