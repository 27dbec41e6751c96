WITH earned AS (SELECT coalesce(segment, 'UNKNOWN') AS segment, month_start, revenue FROM accepted_usage)
SELECT segment, month_start, coalesce(sum(revenue), 0) AS actual_revenue
FROM (
    SELECT DISTINCT segment, make_date(2026, unnest([7, 8, 9, 10, 11, 12]), 1) AS month_start
    FROM earned WHERE earned.month_start < '2026-07-01'
)
LEFT JOIN earned USING (segment, month_start)
GROUP BY ALL
