SELECT place_id, place_name, printf('%.2f', latitude) || '°N ' || printf('%.2f', longitude) || '°E' AS location_text
FROM places
