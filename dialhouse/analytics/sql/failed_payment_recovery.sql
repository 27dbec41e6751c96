SELECT f.payment_id, f.subscriber_id, f.payment_ts, f.amount, recovered_ts, recovered_amount
FROM accepted_payments f
LEFT JOIN LATERAL (
    SELECT s.payment_ts AS recovered_ts, s.amount AS recovered_amount
    FROM accepted_payments s
    WHERE s.subscriber_id = f.subscriber_id AND s.status = 'SUCCESS' AND s.amount > 0
      AND s.payment_ts > f.payment_ts AND s.payment_ts <= f.payment_ts + INTERVAL 168 HOUR
    ORDER BY s.payment_ts, s.amount DESC
    LIMIT 1
) ON true
WHERE f.status = 'FAILED'
