SELECT *, if(table_name = 'dim_channel', (SELECT count(*) FROM known_channels), 0) AS row_count
FROM (VALUES
    ('dim_date', 'date_key', 9), ('dim_time', 'time_key', 5), ('dim_geo', 'geo_key', 4),
    ('dim_subscriber', 'subscriber_key', 9), ('dim_tariff', 'tariff_key', 7),
    ('dim_service', 'service_key', 5), ('dim_cell_site', 'cell_key', 5),
    ('dim_channel', 'channel_key', 4), ('fact_usage', 'usage_key', 11),
    ('fact_billing', 'billing_key', 7), ('fact_payment', 'payment_key', 7),
    ('fact_network_kpi', 'kpi_key', 10)
) AS star(table_name, key_column, column_count)
