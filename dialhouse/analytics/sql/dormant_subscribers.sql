SELECT subscriber_id, segment, last_use,
       DATE '2026-12-31' - greatest(last_use, activation_date) AS idle_days
FROM known_subscribers
LEFT JOIN (
    SELECT subscriber_id, max(day) AS last_use FROM accepted_usage WHERE day <= '2026-12-31' GROUP BY 1
) USING (subscriber_id)
WHERE activation_date <= '2026-12-31' AND coalesce(deactivation_date >= '2026-12-31', true)
  AND idle_days >= 90
