SELECT date, count(DISTINCT subscriber_id) FILTER (day = date) AS active_1d,
       count(DISTINCT subscriber_id) FILTER (day > date - 7) AS active_7d,
       count(DISTINCT subscriber_id) AS active_30d
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM accepted_usage)
LEFT JOIN accepted_usage ON day BETWEEN date - 29 AND date
GROUP BY date
