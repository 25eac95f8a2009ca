WITH {{kpis}}
SELECT '₩ ' || format('{:,.0f}', CAST(total_amount AS DOUBLE)) AS total_text,
       format('{:,}', order_count) || ' 건' AS orders_text,
       '₩ ' || format('{:,.0f}', mean_amount) AS mean_text,
       format('{:,}', total_quantity) || ' EA' AS quantity_text
FROM kpis
