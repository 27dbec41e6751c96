SELECT home_country, home_region, cell_country, cell_region,
       CASE WHEN home_region IS NULL OR cell_region IS NULL THEN NULL
            ELSE NOT (home_country = cell_country AND home_region = cell_region) END AS is_away,
       count(*) AS events, count(DISTINCT subscriber_id) AS subscribers,
       sum(traffic) AS traffic_mb, sum(revenue) AS revenue
FROM (
    SELECT u.*, nullif(s.country, '') AS home_country, nullif(c.country, '') AS cell_country,
           if(s.country <> '', nullif(s.region, ''), NULL) AS home_region,
           if(c.country <> '', nullif(c.region, ''), NULL) AS cell_region
    FROM accepted_usage u
    JOIN known_subscribers s USING (subscriber_id)
    LEFT JOIN known_cells c USING (cell_id)
)
GROUP BY ALL
