SELECT subscriber_id, month_start, tariff_code,
       round(monthly_fee::DECIMAL(30, 4)
             * CASE segment WHEN 'Youth' THEN 0.9 WHEN 'Premium' THEN 1.4
                            WHEN 'Business' THEN 1.7 ELSE 1.0 END
             * CASE year(month_start) WHEN 2024 THEN 0.85 WHEN 2026 THEN 1.2 ELSE 1.0 END, 4) AS amount,
       'monthly_fee' AS charge_type
FROM known_subscribers
JOIN reporting_months
    ON activation_date <= month_start AND coalesce(deactivation_date >= month_start, true)
LEFT JOIN (
    SELECT subscriber_id, tariff_code, monthly_fee
    FROM usage_events JOIN known_tariffs USING (tariff_code)
    WHERE event_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY event_ts DESC, tariff_code DESC) = 1
) USING (subscriber_id)
