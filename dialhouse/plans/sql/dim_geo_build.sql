SELECT country, nullif(region, '') AS region, nullif(city, '') AS city, bool_and(later) AS added_later
FROM (
    SELECT country, region, city, false AS later FROM subscribers
    UNION ALL SELECT country, region, city, false FROM cell_sites
    UNION ALL SELECT country, region, city, true FROM subscriber_updates
)
WHERE country <> ''
GROUP BY ALL
