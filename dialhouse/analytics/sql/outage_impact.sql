SELECT outage_id, o.cell_id, count(event_ts) AS events, count(DISTINCT subscriber_id) AS subscribers,
       coalesce(sum(traffic), 0) AS traffic_mb, coalesce(sum(revenue), 0) AS revenue
FROM cell_outages o
LEFT JOIN (SELECT * FROM accepted_usage SEMI JOIN known_cells USING (cell_id)) u
    ON u.cell_id = o.cell_id AND event_ts >= start_ts AND coalesce(event_ts <= end_ts, true)
GROUP BY ALL
