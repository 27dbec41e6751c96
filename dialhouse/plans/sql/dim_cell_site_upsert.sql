SELECT cell_id, nullif(c.country, '') AS country,
       if(c.country <> '', nullif(region, ''), NULL) AS region,
       if(c.country <> '', nullif(city, ''), NULL) AS city, technology, site_name, last_delivery
FROM (
    SELECT *, NULL::DATE AS last_delivery FROM known_cells
    UNION ALL
    SELECT f[1], f[2], f[3], f[4], f[5], f[6], delivered_on
    FROM settled_records WHERE feed = 'cell_sites'
) c
QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY last_delivery DESC NULLS LAST) = 1
