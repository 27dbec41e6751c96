SELECT strftime(op_ts, '%Y%m%d')::INTEGER AS date_key, subscriber_id, t.tariff_code, amount,
       charge_type, description
FROM accepted_charges b LEFT JOIN known_tariffs t ON t.tariff_code = b.tariff_code
