{{parsed_docs}},
ranked AS (
    SELECT *,
           http_status = 200 AND well_formed AND hourly_time IS NOT NULL AND hourly_temperature IS NOT NULL AS usable,
           count(*) OVER (PARTITION BY place_id, forecast_date) AS fetch_count,
           row_number() OVER (PARTITION BY place_id, forecast_date
                              ORDER BY (http_status = 200 AND well_formed AND hourly_time IS NOT NULL
                                        AND hourly_temperature IS NOT NULL) DESC,
                                       fetched_at DESC, doc_id DESC) AS rn
    FROM parsed
),
latest AS (SELECT * FROM ranked WHERE rn = 1 AND usable)
