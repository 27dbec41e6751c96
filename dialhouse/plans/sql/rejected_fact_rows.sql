SELECT feed, row_id, row_ts, code, reason FROM screened_events WHERE reason IS NOT NULL
