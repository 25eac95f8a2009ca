WITH {{latest}}
SELECT l.place_id, l.forecast_date, p.place_name,
       printf('%.2f', p.latitude) || '°N ' || printf('%.2f', p.longitude) || '°E' AS location_text,
       l.doc_id, l.current_temperature, l.weathercode,
       {{weather_label}} AS label,
       printf('%.1f', l.current_temperature) || ' °C' AS temperature_text,
       l.hourly_temperature,
       list_transform(list_filter(range(0, 24, 3), lambda x: x < len(l.hourly_time)),
                      lambda x: CASE WHEN length(l.hourly_time[x + 1]) >= 16 THEN substr(l.hourly_time[x + 1], 12, 5) END)
           AS tick_labels
FROM latest l LEFT JOIN places p ON l.place_id = p.place_id
