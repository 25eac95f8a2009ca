WITH {{latest}}
SELECT place_id, forecast_date, doc_id, fetched_at, fetch_count FROM latest
