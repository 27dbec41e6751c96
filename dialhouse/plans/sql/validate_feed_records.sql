SELECT record_id, feed, reason, column_name FROM checked_records WHERE reason IS NOT NULL
