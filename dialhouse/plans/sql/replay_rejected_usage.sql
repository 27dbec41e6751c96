SELECT subscriber_id, arrived_on, count(*) AS released_rows,
       sum(coalesce(revenue_amount, 0)) AS revenue,
       min(event_ts) AS first_event, max(event_ts) AS last_event
FROM usage_events
JOIN known_services USING (service_code)
ANTI JOIN known_subscribers USING (subscriber_id)
JOIN (SELECT subscriber_id, min(delivered_on) AS arrived_on FROM settled_updates GROUP BY 1)
    USING (subscriber_id)
WHERE event_ts IS NOT NULL
GROUP BY ALL
