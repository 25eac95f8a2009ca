WITH {{hourly}}
SELECT doc_id, pos, time, hour_label, temperature FROM hourly
