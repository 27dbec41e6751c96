SELECT *, (2000000 * failed + attempts) // (2 * attempts) * 0.0001 AS failure_pct
FROM (
    SELECT month_start, c.channel_code, payment_method, channel_type, count(*) AS attempts,
           count(*) FILTER (status = 'SUCCESS') AS succeeded,
           count(*) FILTER (status = 'FAILED') AS failed,
           sum(if(status = 'SUCCESS', amount, 0)) AS collected,
           count(DISTINCT subscriber_id) FILTER (status = 'SUCCESS') AS payers
    FROM accepted_payments p LEFT JOIN known_channels c ON c.channel_code = p.channel_code
    GROUP BY ALL
)
