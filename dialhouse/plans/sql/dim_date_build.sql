SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d::DATE AS full_date, year(d) AS year,
       quarter(d) AS quarter, month(d) AS month, day(d) AS day, day(d) = 1 AS is_month_start,
       day(d + INTERVAL 1 DAY) = 1 AS is_month_end, dayname(d) LIKE 'S%' AS is_weekend
FROM (
    SELECT unnest(generate_series(coalesce(min(t)::DATE, '2024-01-01'),
                                  coalesce(max(t)::DATE, '2026-12-31'), INTERVAL 1 DAY)) AS d
    FROM (
        SELECT row_ts AS t FROM screened_events
        UNION ALL SELECT unnest([activation_date, deactivation_date]) FROM subscribers
    )
)
