SELECT event_id, event_ts, u.subscriber_id, revenue_amount,
       if(event_ts IS NULL OR s.subscriber_id IS NULL, NULL,
          coalesce(activation_date <= event_ts::DATE, false)
          AND coalesce(deactivation_date >= event_ts::DATE, true)) AS is_active
FROM usage_events u LEFT JOIN known_subscribers s ON s.subscriber_id = u.subscriber_id
