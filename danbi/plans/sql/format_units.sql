WITH {{kpis}}
SELECT format('{:,}', order_count) || ' 건' AS orders_text,
       format('{:,}', total_quantity) || ' EA' AS quantity_text
FROM kpis
