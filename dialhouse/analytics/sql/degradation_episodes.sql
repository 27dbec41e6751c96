WITH bad AS (
    SELECT cell_id, hour_start, sum(call_attempts) AS attempts, sum(call_successes) AS successes
    FROM cell_measurements WHERE call_attempts > 0 AND call_successes IS NOT NULL
    GROUP BY ALL
    HAVING 10 * successes < 9 * attempts
)
SELECT cell_id, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS hours,
       sum(attempts)::BIGINT AS attempts, sum(successes)::BIGINT AS successes, bool_or(ticketed) AS ticketed
FROM (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY cell_id ORDER BY hour_start)) AS run,
           EXISTS (SELECT 1 FROM cell_outages o
                   WHERE o.cell_id = bad.cell_id AND o.start_ts <= hour_start
                     AND coalesce(o.end_ts >= hour_start, true)) AS ticketed
    FROM bad
)
GROUP BY cell_id, run
HAVING count(*) >= 3
