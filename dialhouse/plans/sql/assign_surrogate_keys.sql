SELECT subscriber_id, NULL::DATE AS first_delivery FROM known_subscribers
UNION ALL
SELECT subscriber_id, min(delivered_on)
FROM subscriber_updates ANTI JOIN known_subscribers USING (subscriber_id)
WHERE subscriber_id <> ''
GROUP BY subscriber_id
