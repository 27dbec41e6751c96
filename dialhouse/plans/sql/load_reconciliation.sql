SELECT table_name, count(feed) AS staged_rows, count(feed) - count(reason) AS loaded_rows,
       count(reason) AS rejected_rows, coalesce(sum(measure), 0) AS staged_total,
       coalesce(sum(measure) FILTER (reason IS NULL), 0) AS loaded_total,
       coalesce(sum(measure) FILTER (reason IS NOT NULL), 0) AS rejected_total
FROM unnest(['fact_usage', 'fact_billing', 'fact_payment', 'fact_network_kpi']) AS facts(table_name)
LEFT JOIN screened_events USING (table_name)
GROUP BY table_name
