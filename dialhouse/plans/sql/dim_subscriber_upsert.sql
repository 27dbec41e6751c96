SELECT subscriber_id, msisdn, customer_type, segment, status, activation_date, deactivation_date,
       nullif(s.country, '') AS country, if(s.country <> '', nullif(region, ''), NULL) AS region,
       if(s.country <> '', nullif(city, ''), NULL) AS city, delivered_on AS last_delivery
FROM (SELECT * FROM known_subscribers UNION ALL BY NAME SELECT * FROM settled_updates) s
QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY delivered_on DESC NULLS LAST) = 1
