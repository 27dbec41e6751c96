SELECT month_start, segment,
       row_number() OVER (PARTITION BY month_start, segment ORDER BY revenue DESC, subscriber_id)
           AS position,
       subscriber_id, revenue, events
FROM (
    SELECT month_start, segment, subscriber_id, sum(revenue) AS revenue, count(*) AS events
    FROM accepted_usage GROUP BY ALL
)
QUALIFY position <= 10
