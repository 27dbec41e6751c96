SELECT *, (((revenue_total * 20000)::HUGEINT + sign(revenue_total)::INTEGER * 100 * active_subscribers)
           // (200 * active_subscribers))::DECIMAL(26, 0) * 0.01 AS arpu
FROM (
    SELECT year(event_ts) AS year, month(event_ts) AS month, tariff_name, segment,
           sum(revenue) AS revenue_total, count(DISTINCT subscriber_id) AS active_subscribers
    FROM accepted_usage LEFT JOIN known_tariffs USING (tariff_code)
    WHERE year(event_ts) BETWEEN 2024 AND 2026
    GROUP BY ALL
)
ORDER BY year, month, tariff_name NULLS LAST, segment NULLS LAST
