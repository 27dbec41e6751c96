SELECT *, count(*) OVER same_id AS copies, count(DISTINCT u) OVER same_id > 1 AS conflicting
FROM usage_events u
WHERE event_id <> ''
WINDOW same_id AS (PARTITION BY event_id)
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY event_ts DESC, subscriber_id DESC, tariff_code DESC, service_code DESC, cell_id DESC,
             call_duration_sec DESC, traffic_mb DESC, units DESC, revenue_amount DESC) = 1
UNION ALL
SELECT *, 1, false FROM usage_events WHERE coalesce(event_id, '') = ''
