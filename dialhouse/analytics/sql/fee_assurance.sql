SELECT subscriber_id, month_start,
       CASE WHEN NOT due THEN 'not_live' WHEN fee_rows = 0 THEN 'missing' ELSE 'doubled' END AS finding,
       fee_rows, fee_amount
FROM (
    SELECT subscriber_id, month_start,
           coalesce(activation_date <= month_start, false)
               AND coalesce(deactivation_date >= month_start, true) AS due,
           count(amount) AS fee_rows, coalesce(sum(amount), 0) AS fee_amount
    FROM (
        SELECT *, unnest((SELECT list(month_start) FROM reporting_months)) AS month_start
        FROM known_subscribers
    )
    LEFT JOIN (SELECT * FROM accepted_charges WHERE charge_type = 'monthly_fee')
        USING (subscriber_id, month_start)
    GROUP BY ALL
)
WHERE fee_rows <> due::INTEGER
