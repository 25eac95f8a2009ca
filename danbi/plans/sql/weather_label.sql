WITH {{parsed_docs}}
SELECT weathercode, {{weather_label}} AS label
FROM (SELECT DISTINCT weathercode FROM parsed WHERE well_formed)
