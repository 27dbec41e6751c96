WITH months AS (
    SELECT subscriber_id, month_start, sum(revenue) AS revenue,
           last(tariff_code ORDER BY event_ts, tariff_code) AS tariff
    FROM accepted_usage JOIN known_tariffs USING (tariff_code)
    GROUP BY subscriber_id, month_start
)
SELECT later.month_start, earlier.tariff AS from_tariff, later.tariff AS to_tariff,
       count(*) AS subscribers, sum(earlier.revenue) AS revenue_before,
       sum(later.revenue) AS revenue_after
FROM months later
ASOF JOIN months earlier
    ON earlier.subscriber_id = later.subscriber_id AND later.month_start > earlier.month_start
WHERE earlier.tariff <> later.tariff
GROUP BY ALL
