SELECT *, (((total_revenue * 20000)::HUGEINT + sign(total_revenue)::INTEGER * active_subscribers)
           // (2 * active_subscribers))::DECIMAL(28, 0) * 0.0001 AS arpu
FROM (
    SELECT date_key // 10000 AS year, date_key // 100 % 100 AS month,
           coalesce(tariff_name, 'UNKNOWN') AS tariff_name, coalesce(segment, 'UNKNOWN') AS segment,
           count(DISTINCT subscriber_id) FILTER (record_id IS NULL) AS old_subscribers,
           coalesce(sum(revenue_amount) FILTER (record_id IS NULL), 0) AS old_revenue,
           count(DISTINCT subscriber_id) AS active_subscribers, sum(revenue_amount) AS total_revenue
    FROM usage_facts
    JOIN known_subscribers USING (subscriber_id)
    LEFT JOIN known_tariffs USING (tariff_code)
    GROUP BY ALL
    HAVING count(record_id) > 0
)
