WITH {{parsed_docs}}
SELECT doc_id, place_id, forecast_date, fetched_at, http_status, well_formed,
       current_temperature, weathercode, hourly_time, hourly_temperature
FROM parsed
