SELECT * EXCLUDE (all_hours),
       ((2000000 * events + all_hours) // (2 * all_hours))::BIGINT * 0.0001 AS share_pct
FROM (
    SELECT *, sum(events) OVER (PARTITION BY service_code, is_weekend) AS all_hours
    FROM (
        SELECT service_code, isodow(day) >= 6 AS is_weekend, hour(event_ts) AS hour,
               count(*) AS events, count(DISTINCT subscriber_id) AS subscribers,
               sum(coalesce(call_duration_sec, 0))::BIGINT AS call_seconds, sum(traffic) AS traffic_mb
        FROM accepted_usage GROUP BY ALL
    )
)
