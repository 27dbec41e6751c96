SELECT cell_id, date, hour AS busy_hour, traffic AS busy_traffic_mb, attempts::BIGINT AS busy_attempts,
       sum(traffic) OVER cell_day AS day_traffic_mb, count(*) OVER cell_day AS measured_hours
FROM (
    SELECT cell_id, kpi_ts::DATE AS date, hour(kpi_ts) AS hour,
           sum(coalesce(traffic_mb, 0)) AS traffic, sum(coalesce(call_attempts, 0)) AS attempts
    FROM cell_measurements GROUP BY ALL
)
WINDOW cell_day AS (PARTITION BY cell_id, date)
QUALIFY row_number() OVER (PARTITION BY cell_id, date ORDER BY traffic DESC, hour) = 1
