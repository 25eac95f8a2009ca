checked AS (
    SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS well_formed
    FROM forecast_docs
),
parsed AS (
    SELECT doc_id, place_id, forecast_date, fetched_at, http_status, body, well_formed,
           CASE WHEN well_formed AND json_type(body, '$.current.temperature_2m') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN CAST(json_extract(body, '$.current.temperature_2m') AS DOUBLE) END AS current_temperature,
           CASE WHEN well_formed AND json_type(body, '$.current.weathercode') IN ('UBIGINT', 'BIGINT')
                THEN CAST(json_extract(body, '$.current.weathercode') AS INTEGER) END AS weathercode,
           CASE WHEN well_formed AND json_type(body, '$.hourly.time') = 'ARRAY'
                THEN CAST(json_extract(body, '$.hourly.time') AS VARCHAR[]) END AS hourly_time,
           CASE WHEN well_formed AND json_type(body, '$.hourly.temperature_2m') = 'ARRAY'
                THEN CAST(json_extract(body, '$.hourly.temperature_2m') AS DOUBLE[]) END AS hourly_temperature,
           well_formed AND coalesce(json_type(body, '$.current') = 'OBJECT', false) AS has_current
    FROM checked
)
