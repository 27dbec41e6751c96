SELECT table_name, column_name, code, count(*) AS row_count
FROM (
    SELECT 'usage_events' AS table_name, column_name, code FROM usage_events
    UNPIVOT (code FOR column_name IN (subscriber_id, tariff_code, service_code, cell_id))
    UNION ALL SELECT 'billing', column_name, code FROM billing
    UNPIVOT (code FOR column_name IN (subscriber_id, tariff_code))
    UNION ALL SELECT 'payments', column_name, code FROM payments
    UNPIVOT (code FOR column_name IN (subscriber_id, channel_code))
    UNION ALL SELECT 'network_kpi', 'cell_id', cell_id FROM network_kpi WHERE cell_id IS NOT NULL
)
ANTI JOIN (
    SELECT 'subscriber_id' AS column_name, subscriber_id AS code FROM known_subscribers
    UNION ALL SELECT 'tariff_code', tariff_code FROM known_tariffs
    UNION ALL SELECT 'service_code', service_code FROM known_services
    UNION ALL SELECT 'channel_code', channel_code FROM known_channels
    UNION ALL SELECT 'cell_id', cell_id FROM known_cells
) USING (column_name, code)
GROUP BY ALL
