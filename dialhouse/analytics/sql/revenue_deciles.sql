WITH placed AS (
    SELECT year, amount,
           1 + 10 * (row_number() OVER (PARTITION BY year ORDER BY amount DESC, subscriber_id) - 1)
               // count(*) OVER (PARTITION BY year) AS decile,
           (sum(amount) OVER (PARTITION BY year) * 10000)::HUGEINT AS year_units
    FROM (SELECT year(day) AS year, subscriber_id, sum(revenue) AS amount FROM accepted_usage GROUP BY ALL)
)
SELECT year, decile, count(*) AS subscribers, sum(amount) AS revenue, min(amount) AS min_revenue,
       max(amount) AS max_revenue,
       if(year_units > 0,
          (2000000 * (revenue * 10000)::HUGEINT + sign(revenue)::INTEGER * year_units)
          // (2 * year_units), NULL)::DECIMAL(28, 0) * 0.0001 AS share_pct
FROM placed GROUP BY year, decile, year_units
