WITH sources(source, first_day, last_day) AS (
    SELECT 'usage_events.event_ts', min(event_ts)::DATE, max(event_ts)::DATE FROM usage_events
    UNION ALL SELECT 'billing.op_ts', min(op_ts)::DATE, max(op_ts)::DATE FROM billing
    UNION ALL SELECT 'payments.payment_ts', min(payment_ts)::DATE, max(payment_ts)::DATE FROM payments
    UNION ALL SELECT 'network_kpi.kpi_ts', min(kpi_ts)::DATE, max(kpi_ts)::DATE FROM network_kpi
    UNION ALL SELECT 'subscribers.activation_date', min(activation_date), max(activation_date)
              FROM subscribers
    UNION ALL SELECT 'subscribers.deactivation_date', min(deactivation_date), max(deactivation_date)
              FROM subscribers
)
SELECT *, coalesce(last_day - first_day + 1, 0) AS day_count
FROM (
    SELECT * FROM sources
    UNION ALL
    SELECT 'dim_date', coalesce(min(first_day), '2024-01-01'), coalesce(max(last_day), '2026-12-31')
    FROM sources
)
