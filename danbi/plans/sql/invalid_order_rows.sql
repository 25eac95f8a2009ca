WITH {{order_problems}}
SELECT DISTINCT source_file, sheet_row, order_id, problem FROM problems
