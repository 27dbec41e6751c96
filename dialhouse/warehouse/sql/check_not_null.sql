SELECT *, null_rows = 0 AS passed FROM (
    SELECT 'dim_subscriber' AS table_name, 'msisdn' AS column_name, count(*) AS checked_rows,
           count(*) - count(msisdn) AS null_rows
    FROM known_subscribers
    UNION ALL
    SELECT 'dim_tariff', 'tariff_name', count(*), count(*) - count(tariff_name) FROM known_tariffs
    UNION ALL
    SELECT 'dim_service', 'service_name', count(*), count(*) - count(service_name) FROM known_services
    UNION ALL
    SELECT 'dim_channel', 'channel_name', count(*), count(*) - count(channel_name) FROM known_channels
    UNION ALL
    SELECT 'fact_billing', 'amount', count(*), count(*) - count(amount)
    FROM billing JOIN known_subscribers USING (subscriber_id) WHERE op_ts IS NOT NULL
    UNION ALL
    SELECT 'fact_payment', 'amount', count(*), count(*) - count(amount)
    FROM payments JOIN known_subscribers USING (subscriber_id) WHERE payment_ts IS NOT NULL
)
