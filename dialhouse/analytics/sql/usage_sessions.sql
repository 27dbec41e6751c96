SELECT subscriber_id, session_start, max(event_ts) AS session_end, count(*) AS events,
       sum(traffic) AS traffic_mb, sum(revenue) AS revenue
FROM (
    SELECT *, max(if(event_ts <= previous_ts + INTERVAL 1800 SECOND, NULL, event_ts))
                  OVER (PARTITION BY subscriber_id ORDER BY event_ts) AS session_start
    FROM (
        SELECT *, lag(event_ts) OVER (PARTITION BY subscriber_id ORDER BY event_ts) AS previous_ts
        FROM accepted_usage
    )
)
GROUP BY ALL
