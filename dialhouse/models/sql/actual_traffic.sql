SELECT cell_id, hour_start, sum(traffic_mb)::DOUBLE / count(*) AS actual_mb
FROM cell_measurements
WHERE traffic_mb IS NOT NULL AND kpi_ts::DATE BETWEEN '2026-12-29' AND '2026-12-31'
GROUP BY ALL
