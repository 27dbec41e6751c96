SELECT month_start, tariff_code, count(*) AS fees,
       count(*) FILTER (abs(amount - list_fee) > 0.1 * abs(list_fee)) AS stray_fees,
       sum(amount) AS billed, sum(list_fee) AS listed, sum(greatest(amount - list_fee, 0)) AS overbilled,
       sum(greatest(list_fee - amount, 0)) AS underbilled
FROM (
    SELECT *, round(monthly_fee::DECIMAL(30, 4)
                    * CASE segment WHEN 'Youth' THEN 0.9 WHEN 'Premium' THEN 1.4
                                   WHEN 'Business' THEN 1.7 ELSE 1.0 END
                    * CASE year(op_ts) WHEN 2024 THEN 0.85 WHEN 2026 THEN 1.2 ELSE 1.0 END, 4) AS list_fee
    FROM accepted_charges JOIN known_tariffs USING (tariff_code)
    WHERE charge_type = 'monthly_fee' AND monthly_fee IS NOT NULL
)
GROUP BY ALL
