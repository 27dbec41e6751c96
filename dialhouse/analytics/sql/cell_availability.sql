WITH cell_months AS (
    SELECT *, month_start + INTERVAL 1 MONTH AS month_end, 86400 * day(last_day(month_start)) AS seconds
    FROM (
        SELECT cell_id, unnest((SELECT list(month_start) FROM reporting_months)) AS month_start
        FROM known_cells
    )
),
pieces AS (
    SELECT cell_id, month_start, greatest(date_trunc('second', start_ts), month_start) AS opens,
           least(date_trunc('second', end_ts), month_end) AS closes
    FROM cell_months JOIN cell_outages USING (cell_id)
    WHERE start_ts IS NOT NULL AND opens < closes
),
stretches AS (
    SELECT cell_id, month_start, sum(change) OVER in_order AS open_tickets,
           date_diff('second', moment, lead(moment) OVER in_order) AS length
    FROM (SELECT *, unnest([opens, closes]) AS moment, unnest([1, -1]) AS change FROM pieces)
    WINDOW in_order AS (PARTITION BY cell_id, month_start ORDER BY moment)
)
SELECT cell_id, month_start, coalesce(sum(length) FILTER (open_tickets > 0), 0)::BIGINT AS down_seconds,
       ((2000000 * (seconds - down_seconds) + seconds) // (2 * seconds))::BIGINT * 0.0001
           AS availability_pct
FROM cell_months LEFT JOIN stretches USING (cell_id, month_start)
GROUP BY cell_id, month_start, seconds
