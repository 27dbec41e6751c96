SELECT * FROM (
    SELECT *, NULL::DATE AS last_delivery FROM known_channels
    UNION ALL
    SELECT f[1], f[2], f[3], delivered_on FROM settled_records WHERE feed = 'channels'
)
QUALIFY row_number() OVER (PARTITION BY channel_code ORDER BY last_delivery DESC NULLS LAST) = 1
