SELECT month_start, technology,
       row_number() OVER (PARTITION BY month_start, technology ORDER BY drop_pct DESC, cell_id)
           AS position,
       cell_id, attempts::BIGINT AS attempts, drops::BIGINT AS drops, drop_pct
FROM (
    SELECT date_trunc('month', kpi_ts)::DATE AS month_start, technology, cell_id,
           sum(call_attempts) AS attempts, sum(call_drops) AS drops,
           ((2000000 * drops + attempts) // (2 * attempts))::BIGINT * 0.0001 AS drop_pct
    FROM cell_measurements
    WHERE call_attempts > 0 AND call_drops BETWEEN 0 AND call_attempts
    GROUP BY 1, 2, 3
    HAVING attempts >= 1000
)
QUALIFY position <= 10
