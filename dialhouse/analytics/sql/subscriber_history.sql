SELECT subscriber_id, row_number() OVER versions AS version, customer_type, segment, status,
       delivered_on AS valid_from, lead(delivered_on) OVER versions - 1 AS valid_to,
       lead(delivered_on) OVER versions IS NULL AS is_current
FROM (
    SELECT * FROM (SELECT * FROM known_subscribers UNION ALL BY NAME SELECT * FROM settled_updates)
    WINDOW states AS (PARTITION BY subscriber_id ORDER BY delivered_on NULLS FIRST)
    QUALIFY row_number() OVER states = 1
         OR customer_type IS DISTINCT FROM lag(customer_type) OVER states
         OR segment IS DISTINCT FROM lag(segment) OVER states
         OR status IS DISTINCT FROM lag(status) OVER states
)
WINDOW versions AS (PARTITION BY subscriber_id ORDER BY delivered_on NULLS FIRST)
