-- Counts the holders day by day, up to a horizon after which nothing changes any more.
WITH horizon AS (SELECT max(greatest(activation_date, deactivation_date)) + 1 AS day FROM known_subscribers),
days AS (
    SELECT msisdn, day::DATE AS day, count(*) AS holders
    FROM (
        SELECT msisdn,
               unnest(generate_series(activation_date, coalesce(deactivation_date, (FROM horizon)),
                                      INTERVAL 1 DAY)) AS day
        FROM known_subscribers WHERE msisdn <> ''
    )
    GROUP BY ALL
    HAVING holders > 1
)
SELECT msisdn, min(day) AS first_day, nullif(max(day), (FROM horizon)) AS last_day, holders
FROM (SELECT *, day - row_number() OVER (PARTITION BY msisdn, holders ORDER BY day)::INTEGER AS run FROM days)
GROUP BY msisdn, holders, run
