SELECT payment_id, subscriber_id, payment_ts, status = 'FAILED' AS failed
FROM accepted_payments WHERE status IN ('SUCCESS', 'FAILED') AND payment_ts >= '2026-07-01'
