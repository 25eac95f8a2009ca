WITH {{parsed_docs}}
SELECT doc_id, place_id, forecast_date, fetched_at,
       CASE WHEN http_status <> 200 THEN 'http_error'
            WHEN NOT well_formed THEN 'not_json_object'
            WHEN hourly_time IS NULL OR hourly_temperature IS NULL THEN 'no_hourly' END AS reason
FROM parsed
WHERE NOT (http_status = 200 AND well_formed AND hourly_time IS NOT NULL AND hourly_temperature IS NOT NULL)
