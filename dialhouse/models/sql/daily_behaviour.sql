SELECT subscriber_id, day AS date, count(*) AS events, coalesce(sum(call_duration_sec), 0) AS call_seconds,
       sum(traffic) AS traffic_mb, count(*) FILTER (hour(event_ts) < 6) AS night_events,
       count(DISTINCT hour(event_ts)) AS active_hours, count(DISTINCT known_cell) AS cells,
       count(DISTINCT hour(event_ts)) FILTER (regions > 1) AS split_hours
FROM (
    SELECT u.*, c.cell_id AS known_cell,
           count(DISTINCT (country, region)) FILTER (country <> '' AND region <> '')
               OVER (PARTITION BY subscriber_id, date_trunc('hour', event_ts)) AS regions
    FROM accepted_usage u LEFT JOIN known_cells c ON c.cell_id = u.cell_id
)
GROUP BY subscriber_id, day
