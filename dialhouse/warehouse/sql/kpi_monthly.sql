SELECT *, (((total_revenue * 20000)::HUGEINT + sign(total_revenue)::INTEGER * active_subscribers)
           // (2 * active_subscribers))::DECIMAL(28, 0) * 0.0001 AS arpu
FROM (
    SELECT year(event_ts) AS year, month(event_ts) AS month,
           coalesce(tariff_name, 'UNKNOWN') AS tariff_name, coalesce(segment, 'UNKNOWN') AS segment,
           count(DISTINCT subscriber_id) AS active_subscribers, sum(revenue) AS total_revenue
    FROM accepted_usage LEFT JOIN known_tariffs USING (tariff_code)
    GROUP BY ALL
)
