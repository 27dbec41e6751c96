SELECT DISTINCT strftime(t, '%H%M%S')::INTEGER AS time_key, strftime(t, '%H:%M:%S') AS full_time,
       hour(t) AS hour, minute(t) AS minute, second(t) AS second
FROM (SELECT date_trunc(if(feed = 'network_kpi', 'hour', 'minute'), row_ts) AS t FROM screened_events)
WHERE t IS NOT NULL
