{{parsed_docs}},
sized AS (
    SELECT doc_id, hourly_time, hourly_temperature,
           greatest(coalesce(len(hourly_time), 0), coalesce(len(hourly_temperature), 0)) AS n
    FROM parsed WHERE well_formed AND (hourly_time IS NOT NULL OR hourly_temperature IS NOT NULL)
),
hourly AS (
    SELECT doc_id, CAST(pos AS INTEGER) AS pos, hourly_time[pos + 1] AS time,
           CASE WHEN length(hourly_time[pos + 1]) >= 16 THEN substr(hourly_time[pos + 1], 12, 5) END AS hour_label,
           hourly_temperature[pos + 1] AS temperature
    FROM (SELECT *, unnest(range(0, n)) AS pos FROM sized WHERE n > 0)
)
