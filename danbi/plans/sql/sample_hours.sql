WITH {{hourly}}
SELECT doc_id, pos, hour_label FROM hourly WHERE pos % 3 = 0 AND pos < 24
