SELECT * FROM (
    SELECT *, NULL::DATE AS last_delivery FROM known_services
    UNION ALL
    SELECT f[1], f[2], f[3], f[4] = 't', delivered_on FROM settled_records WHERE feed = 'services'
)
QUALIFY row_number() OVER (PARTITION BY service_code ORDER BY last_delivery DESC NULLS LAST) = 1
