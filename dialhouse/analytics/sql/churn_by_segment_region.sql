SELECT *, (2000000 * churned + base_subscribers) // (2 * nullif(base_subscribers, 0)) * 0.0001
    AS churn_rate_pct
FROM (
    SELECT month_start, segment, if(country <> '', nullif(region, ''), NULL) AS region,
           count(*) FILTER (activation_date <= month_start
                            AND coalesce(deactivation_date >= month_start, true)) AS base_subscribers,
           count(*) FILTER (date_trunc('month', activation_date) = month_start) AS activated,
           count(*) FILTER (date_trunc('month', deactivation_date) = month_start) AS churned
    FROM (
        SELECT *, unnest((SELECT list(month_start) FROM reporting_months)) AS month_start
        FROM known_subscribers
    )
    GROUP BY ALL
)
WHERE base_subscribers > 0 OR activated > 0 OR churned > 0
