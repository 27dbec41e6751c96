SELECT 'v_kpi_monthly' AS view_name,
       count(DISTINCT (month_start, coalesce(tariff_name, 'UNKNOWN'), coalesce(segment, 'UNKNOWN')))
           AS row_count,
       coalesce(sum(revenue), 0) AS total
FROM accepted_usage LEFT JOIN known_tariffs USING (tariff_code)
UNION ALL
SELECT 'v_churn_monthly', count(*), coalesce(sum(churned_subscribers), 0)::BIGINT FROM churn_mart
UNION ALL
SELECT 'v_network_daily', count(*), coalesce(sum(traffic_mb), 0) FROM network_mart
