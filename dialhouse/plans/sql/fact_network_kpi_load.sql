SELECT strftime(kpi_ts, '%Y%m%d')::INTEGER AS date_key, hour(kpi_ts) * 10000 AS time_key, cell_id,
       coalesce(traffic_mb, 0) AS traffic_mb, coalesce(call_attempts, 0) AS call_attempts,
       coalesce(call_successes, 0) AS call_successes, coalesce(call_drops, 0) AS call_drops,
       success_hundredths::BIGINT * 0.01 AS success_ratio, drop_hundredths::BIGINT * 0.01 AS drop_ratio
FROM cell_measurements WHERE NOT overflows
