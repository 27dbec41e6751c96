SELECT period, source, date, count(*) AS row_count, sum(coalesce(measure, 0)) AS total
FROM (
    SELECT table_name AS source, row_ts::DATE AS date, measure FROM screened_events WHERE reason IS NULL
    UNION ALL
    SELECT 'v_network_daily', date, traffic_mb FROM network_mart
) AS sources
JOIN (VALUES ('day', DATE '2026-12-30', DATE '2026-12-30'),
             ('range', DATE '2025-03-20', DATE '2025-04-09'),
             ('year', DATE '2024-01-01', DATE '2024-12-31')) AS periods(period, first_day, last_day)
  ON date BETWEEN first_day AND last_day
GROUP BY ALL
