WITH lives AS (
    SELECT segment, coalesce(deactivation_date <= '2026-12-31', false) AS has_left,
           if(has_left, deactivation_date, DATE '2026-12-31') - activation_date AS tenure_days
    FROM known_subscribers
    WHERE activation_date <= '2026-12-31' AND coalesce(deactivation_date >= activation_date, true)
)
SELECT *, product(1 - leavers / at_risk) OVER (PARTITION BY segment ORDER BY tenure_days) AS survival
FROM (
    SELECT segment, tenure_days,
           (SELECT count(*) FROM lives o
            WHERE o.segment IS NOT DISTINCT FROM l.segment AND o.tenure_days >= l.tenure_days) AS at_risk,
           count(*) AS leavers
    FROM lives l WHERE has_left GROUP BY segment, tenure_days
)
