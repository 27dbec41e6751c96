SELECT * REPLACE (date_trunc('second', op_ts) AS op_ts) FROM billing
