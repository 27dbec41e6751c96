SELECT source, cell_id AS target, count(*) AS moves
FROM (
    SELECT cell_id, event_ts, lag(cell_id) OVER trail AS source, lag(event_ts) OVER trail AS left_at
    FROM accepted_usage SEMI JOIN known_cells USING (cell_id)
    WINDOW trail AS (PARTITION BY subscriber_id ORDER BY event_ts, cell_id)
)
WHERE source <> cell_id AND event_ts <= left_at + INTERVAL 1800 SECOND
GROUP BY ALL
