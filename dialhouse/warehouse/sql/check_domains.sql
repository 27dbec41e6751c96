-- The right joins give an empty table one row of nulls, so that its columns are still listed.
WITH one AS (SELECT 1),
texts AS (
    SELECT 'subscribers' AS table_name, name, v FROM (FROM subscribers RIGHT JOIN one ON true)
    UNPIVOT INCLUDE NULLS (
        v FOR name IN (subscriber_id, msisdn, customer_type, segment, status, country, region, city))
    UNION ALL
    SELECT 'tariffs', name, v FROM (FROM tariffs RIGHT JOIN one ON true)
    UNPIVOT INCLUDE NULLS (v FOR name IN (tariff_code, tariff_name, tariff_type))
    UNION ALL
    SELECT 'services', name, v FROM (FROM services RIGHT JOIN one ON true)
    UNPIVOT INCLUDE NULLS (v FOR name IN (service_code, service_name, service_group))
    UNION ALL
    SELECT 'channels', name, v FROM (FROM channels RIGHT JOIN one ON true)
    UNPIVOT INCLUDE NULLS (v FOR name IN (channel_code, channel_name, channel_type))
    UNION ALL
    SELECT 'cell_sites', name, v FROM (FROM cell_sites RIGHT JOIN one ON true)
    UNPIVOT INCLUDE NULLS (v FOR name IN (cell_id, country, region, city, technology, site_name))
    UNION ALL
    SELECT 'usage_events', name, v FROM (FROM usage_events RIGHT JOIN one ON true)
    UNPIVOT INCLUDE NULLS (v FOR name IN (event_id, subscriber_id, tariff_code, service_code, cell_id))
    UNION ALL
    SELECT 'billing', name, v FROM (FROM billing RIGHT JOIN one ON true)
    UNPIVOT INCLUDE NULLS (v FOR name IN (billing_id, subscriber_id, tariff_code, charge_type, description))
    UNION ALL
    SELECT 'payments', name, v FROM (FROM payments RIGHT JOIN one ON true)
    UNPIVOT INCLUDE NULLS (v FOR name IN (payment_id, subscriber_id, channel_code, payment_method, status))
    UNION ALL
    SELECT 'network_kpi', name, v FROM (FROM network_kpi RIGHT JOIN one ON true)
    UNPIVOT INCLUDE NULLS (v FOR name IN (kpi_id, cell_id))
)
SELECT table_name, name AS column_name,
       count(*) FILTER (length(v) > CASE
           WHEN name = 'technology' THEN 10
           WHEN name = 'msisdn' THEN 20
           WHEN name IN ('customer_type', 'status') THEN 30
           WHEN name IN ('event_id', 'billing_id', 'payment_id', 'kpi_id') THEN 64
           WHEN name IN ('country', 'region', 'city', 'service_group') THEN 100
           WHEN ends_with(name, '_name') THEN 200
           WHEN name = 'description' THEN 500
           ELSE 50 END) AS violations,
       max(length(v)) AS max_length
FROM texts GROUP BY ALL
UNION ALL
SELECT 'network_kpi', 'success_ratio', count(*) FILTER (abs(success_hundredths) >= 100000), NULL
FROM measurements
UNION ALL
SELECT 'network_kpi', 'drop_ratio', count(*) FILTER (abs(drop_hundredths) >= 100000), NULL
FROM measurements
