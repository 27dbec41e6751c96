-- Every code, place and event counts before the update unless it is "later", and always after it.
WITH delivered AS (SELECT feed, f FROM checked_records WHERE reason IS NULL),
codes AS (
    SELECT feed, code, bool_and(later) AS later FROM (
        SELECT 'subscribers' AS feed, subscriber_id AS code, false AS later FROM known_subscribers
        UNION ALL SELECT 'tariffs', tariff_code, false FROM known_tariffs
        UNION ALL SELECT 'services', service_code, false FROM known_services
        UNION ALL SELECT 'channels', channel_code, false FROM known_channels
        UNION ALL SELECT 'cell_sites', cell_id, false FROM known_cells
        UNION ALL SELECT 'subscribers', subscriber_id, true FROM settled_updates
        UNION ALL SELECT feed, f[1], true FROM settled_records
                  WHERE feed IN ('tariffs', 'services', 'channels', 'cell_sites')
    ) GROUP BY ALL
),
events AS (
    SELECT 'fact_usage' AS table_name, event_ts AS t, 'subscribers' AS feed, subscriber_id AS code,
           service_code, true AS loadable, record_id IS NOT NULL AS later
    FROM (SELECT * FROM usage_events UNION ALL BY NAME SELECT * FROM delivered_usage)
    UNION ALL
    SELECT 'fact_billing', op_ts, 'subscribers', subscriber_id, NULL, amount IS NOT NULL, false FROM billing
    UNION ALL
    SELECT 'fact_payment', payment_ts, 'subscribers', subscriber_id, NULL, amount IS NOT NULL, false
    FROM payments
    UNION ALL
    SELECT 'fact_network_kpi', hour_start, 'cell_sites', cell_id, NULL, NOT overflows, false FROM measurements
    UNION ALL
    SELECT if(feed = 'billing', 'fact_billing', 'fact_payment'), try_cast(f[2] AS TIMESTAMP),
           'subscribers', f[3], NULL, f[5] IS NOT NULL, true
    FROM delivered WHERE feed IN ('billing', 'payments')
    UNION ALL
    SELECT 'fact_network_kpi', date_trunc('hour', try_cast(f[2] AS TIMESTAMP)), 'cell_sites', f[3], NULL,
           NOT coalesce(n[1] > 0 AND 20000 * greatest(abs(n[2]), abs(n[3])) >= 199999 * n[1], false), true
    FROM (SELECT *, try_cast(f[5:7] AS HUGEINT[]) AS n FROM delivered WHERE feed = 'network_kpi')
),
days AS (
    SELECT t::DATE AS day, later FROM events
    UNION ALL SELECT unnest([activation_date, deactivation_date]), false FROM subscribers
),
stored_rows AS (
    SELECT 'dim_' || rtrim(feed, 's') AS table_name, later FROM codes
    UNION ALL
    SELECT 'dim_time', bool_and(later) FROM events WHERE t IS NOT NULL GROUP BY hour(t), minute(t)
    UNION ALL
    SELECT 'dim_geo', bool_and(later) FROM (
        SELECT country, region, city, false AS later FROM subscribers
        UNION ALL SELECT country, region, city, false FROM cell_sites
        UNION ALL SELECT country, region, city, true FROM settled_updates
        UNION ALL SELECT f[2], f[3], f[4], true FROM settled_records WHERE feed = 'cell_sites'
    ) WHERE country <> '' GROUP BY country, nullif(region, ''), nullif(city, '')
    UNION ALL
    SELECT table_name, e.later OR owner.later OR coalesce(service.later, false)
    FROM events e
    JOIN codes owner USING (feed, code)
    LEFT JOIN codes service ON service.feed = 'services' AND service.code = e.service_code
    WHERE t IS NOT NULL AND loadable AND (table_name <> 'fact_usage' OR service.code IS NOT NULL)
)
SELECT table_name, count(*) FILTER (NOT later) AS rows_before, count(*) AS rows_after
FROM stored_rows GROUP BY table_name
UNION ALL
SELECT 'dim_date', max(day) FILTER (NOT later) - min(day) FILTER (NOT later) + 1, max(day) - min(day) + 1
FROM days
