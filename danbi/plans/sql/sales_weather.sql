WITH {{sales_rows}},
{{latest}},
daily AS (
    SELECT region, CAST(order_ts AS DATE) AS day, CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 2)) AS sales, count(*) AS order_count
    FROM selected WHERE order_ts IS NOT NULL GROUP BY ALL
),
placed AS (
    SELECT p.region, l.forecast_date AS day, l.hourly_temperature, CASE WHEN l.weathercode BETWEEN 0 AND 99 THEN l.weathercode END AS weathercode
    FROM latest l JOIN (SELECT DISTINCT place_id, region FROM places) p USING (place_id)
),
weather AS (
    SELECT region, day, count(*) AS place_count, max(weathercode) AS weathercode FROM placed GROUP BY ALL
),
hours AS (
    SELECT region, day, avg(temperature) AS mean_temperature
    FROM (SELECT region, day, unnest(hourly_temperature) AS temperature FROM placed) GROUP BY ALL
)
SELECT region, day, sales, order_count, coalesce(place_count, 0) AS place_count, mean_temperature, weathercode,
       {{weather_label}} AS label
FROM daily LEFT JOIN weather USING (region, day) LEFT JOIN hours USING (region, day)
