SELECT subscriber_id, coalesce(deactivation_date <= '2026-12-31', false) AS churned
FROM known_subscribers
WHERE activation_date <= '2026-10-01' AND coalesce(deactivation_date >= '2026-10-01', true)
