SELECT DISTINCT cell_id, hour_start,
       EXISTS (SELECT 1 FROM cell_outages o
               WHERE o.cell_id = m.cell_id AND o.start_ts <= m.hour_start
                 AND coalesce(o.end_ts >= m.hour_start, true)) AS in_outage
FROM cell_measurements m
WHERE call_attempts > 0 AND call_successes IS NOT NULL AND kpi_ts >= '2026-07-01'
