SELECT month_start,
       CASE WHEN activation_date IS NULL THEN 'no_activation'
            WHEN day < activation_date THEN 'before_activation'
            WHEN day > deactivation_date THEN 'after_deactivation' END AS cause,
       count(*) AS events, count(DISTINCT subscriber_id) AS subscribers,
       sum(traffic) AS traffic_mb, sum(revenue) AS revenue
FROM accepted_usage WHERE cause IS NOT NULL GROUP BY ALL
