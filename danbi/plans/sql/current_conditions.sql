WITH {{parsed_docs}}
SELECT doc_id, place_id, forecast_date, current_temperature AS temperature, weathercode,
       {{weather_label}} AS label,
       printf('%.1f', current_temperature) || ' °C' AS temperature_text
FROM parsed WHERE well_formed
