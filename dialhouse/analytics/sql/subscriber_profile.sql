SELECT s.subscriber_id, s.segment, count(u.event_ts) AS events, min(event_ts) AS first_use,
       max(event_ts) AS last_use, coalesce(sum(call_duration_sec), 0)::BIGINT AS call_seconds,
       coalesce(sum(traffic), 0) AS traffic_mb, coalesce(sum(revenue), 0) AS revenue,
       (SELECT cell_id FROM accepted_usage c JOIN known_cells USING (cell_id)
        WHERE c.subscriber_id = s.subscriber_id
        GROUP BY cell_id ORDER BY count(*) DESC, cell_id LIMIT 1) AS main_cell,
       (SELECT coalesce(sum(amount), 0) FROM accepted_charges b
        WHERE b.subscriber_id = s.subscriber_id) AS billed,
       (SELECT coalesce(sum(amount), 0) FROM accepted_payments p
        WHERE p.subscriber_id = s.subscriber_id AND p.status = 'SUCCESS') AS paid,
       (SELECT count(*) FROM accepted_payments p
        WHERE p.subscriber_id = s.subscriber_id AND p.status = 'FAILED') AS failed_payments
FROM known_subscribers s LEFT JOIN accepted_usage u ON u.subscriber_id = s.subscriber_id
GROUP BY s.subscriber_id, s.segment
