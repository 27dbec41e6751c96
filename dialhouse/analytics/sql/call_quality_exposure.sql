SELECT subscriber_id, month_start, count(*) AS calls,
       count(*) FILTER (event_ts <= kpi_ts + INTERVAL 2 HOUR) AS measured_calls,
       count(*) FILTER (event_ts <= kpi_ts + INTERVAL 2 HOUR AND poor) AS poor_calls
FROM accepted_usage u
ASOF LEFT JOIN (
    SELECT cell_id, kpi_ts, 10 * sum(call_successes) < 9 * sum(call_attempts) AS poor
    FROM cell_measurements WHERE call_attempts > 0 AND call_successes IS NOT NULL
    GROUP BY ALL
) m ON m.cell_id = u.cell_id AND u.event_ts >= m.kpi_ts
WHERE service_code = 'VOICE'
GROUP BY ALL
