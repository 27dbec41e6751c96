SELECT month_start, tariff_code, service_code, count(*) AS events, sum(revenue) AS charged,
       sum(rated_amount) AS rated, sum(revenue) - sum(rated_amount) AS difference
FROM priced_usage WHERE rated_amount IS NOT NULL GROUP BY ALL
