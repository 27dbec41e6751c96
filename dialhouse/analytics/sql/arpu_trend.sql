WITH months AS (
    SELECT month_start, segment, sum(revenue) AS earned,
           ((earned * 20000)::HUGEINT + sign(earned)::INTEGER * count(DISTINCT subscriber_id))
               // (2 * count(DISTINCT subscriber_id)) AS units
    FROM accepted_usage GROUP BY month_start, segment
)
SELECT n.month_start, n.segment, n.earned AS revenue,
       sum(n.earned) OVER (PARTITION BY n.segment, year(n.month_start) ORDER BY n.month_start)
           AS ytd_revenue,
       n.units::DECIMAL(28, 0) * 0.0001 AS arpu,
       ((20000 * (n.units - m.units) + sign(n.units - m.units) * m.units) // (2 * m.units))
           ::DECIMAL(26, 0) * 0.01 AS mom_pct,
       ((20000 * (n.units - y.units) + sign(n.units - y.units) * y.units) // (2 * y.units))
           ::DECIMAL(26, 0) * 0.01 AS yoy_pct
FROM months n
LEFT JOIN months m ON m.segment IS NOT DISTINCT FROM n.segment
    AND m.month_start = n.month_start - INTERVAL 1 MONTH AND m.units > 0
LEFT JOIN months y ON y.segment IS NOT DISTINCT FROM n.segment
    AND y.month_start = n.month_start - INTERVAL 12 MONTH AND y.units > 0
