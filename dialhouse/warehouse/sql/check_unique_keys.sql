SELECT * FROM (
    SELECT 'subscribers' AS table_name, subscriber_id AS key_value, count(*) AS row_count,
           count(DISTINCT t) AS distinct_rows
    FROM subscribers t GROUP BY 2
    UNION ALL SELECT 'tariffs', tariff_code, count(*), count(DISTINCT t) FROM tariffs t GROUP BY 2
    UNION ALL SELECT 'services', service_code, count(*), count(DISTINCT t) FROM services t GROUP BY 2
    UNION ALL SELECT 'channels', channel_code, count(*), count(DISTINCT t) FROM channels t GROUP BY 2
    UNION ALL SELECT 'cell_sites', cell_id, count(*), count(DISTINCT t) FROM cell_sites t GROUP BY 2
    UNION ALL SELECT 'usage_events', event_id, count(*), count(DISTINCT t) FROM usage_events t GROUP BY 2
    UNION ALL SELECT 'billing', billing_id, count(*), count(DISTINCT t) FROM billing t GROUP BY 2
    UNION ALL SELECT 'payments', payment_id, count(*), count(DISTINCT t) FROM payments t GROUP BY 2
    UNION ALL SELECT 'network_kpi', kpi_id, count(*), count(DISTINCT t) FROM network_kpi t GROUP BY 2
)
WHERE key_value <> '' AND row_count > 1
