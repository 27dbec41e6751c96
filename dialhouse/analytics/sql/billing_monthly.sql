SELECT *, (((net_amount * 20000)::HUGEINT + sign(net_amount)::INTEGER * subscribers)
           // (2 * subscribers))::DECIMAL(28, 0) * 0.0001 AS net_per_subscriber
FROM (
    SELECT month_start, coalesce(tariff_name, 'UNKNOWN') AS tariff_name,
           coalesce(segment, 'UNKNOWN') AS segment,
           sum(if(charge_type = 'monthly_fee', amount, 0)) AS fees,
           sum(if(charge_type = 'discount', amount, 0)) AS discounts,
           sum(if(charge_type = 'adjustment', amount, 0)) AS adjustments,
           sum(if(charge_type IN ('monthly_fee', 'discount', 'adjustment'), 0, amount)) AS other_charges,
           sum(amount) AS net_amount, count(DISTINCT subscriber_id) AS subscribers
    FROM accepted_charges LEFT JOIN known_tariffs USING (tariff_code)
    GROUP BY ALL
)
