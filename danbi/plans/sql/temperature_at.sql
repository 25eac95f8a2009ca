-- The check instant is 2024-06-30 05:30:00 UTC; Seoul keeps UTC+9 all year.
WITH {{parsed_docs}},
h AS (SELECT CAST(hour(TIMESTAMP '2024-06-30 05:30:00' + INTERVAL 9 HOUR) AS INTEGER) AS hour)
SELECT doc_id, h.hour, hourly_temperature[h.hour + 1] AS temperature
FROM parsed, h WHERE well_formed
