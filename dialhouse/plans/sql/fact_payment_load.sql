SELECT strftime(payment_ts, '%Y%m%d')::INTEGER AS date_key, subscriber_id, c.channel_code, amount,
       payment_method, status
FROM accepted_payments p LEFT JOIN known_channels c ON c.channel_code = p.channel_code
