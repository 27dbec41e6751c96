WITH member_months AS (
    SELECT subscriber_id, deactivation_date, date_trunc('month', activation_date)::DATE AS cohort_month,
           unnest(generate_series(cohort_month, DATE '2026-12-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM known_subscribers
),
cohorts AS (
    SELECT cohort_month, date_diff('month', cohort_month, month_start) AS month_offset,
           count(DISTINCT subscriber_id) AS cohort_size,
           count(DISTINCT subscriber_id)
               FILTER (coalesce(m.deactivation_date > last_day(month_start), true)) AS retained,
           count(DISTINCT subscriber_id) FILTER (event_ts IS NOT NULL) AS active,
           coalesce(sum(revenue), 0) AS revenue
    FROM member_months m LEFT JOIN accepted_usage USING (subscriber_id, month_start)
    GROUP BY ALL
)
SELECT * EXCLUDE (earned),
       (((earned * 20000)::HUGEINT + sign(earned)::INTEGER * cohort_size) // (2 * cohort_size))
           ::DECIMAL(28, 0) * 0.0001 AS value_per_member
FROM (SELECT *, sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_offset) AS earned FROM cohorts)
