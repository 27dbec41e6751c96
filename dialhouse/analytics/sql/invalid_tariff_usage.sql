SELECT month_start, tariff_code,
       CASE WHEN day < valid_from THEN 'not_yet_valid' WHEN day > valid_to THEN 'expired' END AS cause,
       count(DISTINCT subscriber_id) AS subscribers, count(*) AS events, sum(traffic) AS traffic_mb,
       sum(revenue) AS revenue
FROM accepted_usage JOIN known_tariffs USING (tariff_code)
WHERE cause IS NOT NULL
GROUP BY ALL
