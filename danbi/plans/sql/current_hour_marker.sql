-- The check instant is 2024-06-30 05:30:00 UTC; Seoul keeps UTC+9 all year.
WITH {{latest}},
h AS (SELECT CAST(hour(TIMESTAMP '2024-06-30 05:30:00' + INTERVAL 9 HOUR) AS INTEGER) AS hour)
SELECT place_id, forecast_date, doc_id, h.hour,
       hourly_temperature[h.hour + 1] AS temperature,
       '현재 ' || printf('%.1f', hourly_temperature[h.hour + 1]) || '°C' AS marker_text
FROM latest, h
