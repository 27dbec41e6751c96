SELECT * FROM (
    SELECT tariff_code, tariff_name, tariff_type, is_active, valid_from, valid_to,
           NULL::DATE AS last_delivery
    FROM known_tariffs
    UNION ALL
    SELECT f[1], f[2], f[3], f[4] = 't', try_cast(f[5] AS DATE), try_cast(f[6] AS DATE), delivered_on
    FROM settled_records WHERE feed = 'tariffs'
)
QUALIFY row_number() OVER (PARTITION BY tariff_code ORDER BY last_delivery DESC NULLS LAST) = 1
