SELECT r.feed, r.delivered_on, count(DISTINCT r.file_name) AS files, count(c.record_id) AS records,
       count(c.reason) AS invalid_records, records - count(DISTINCT c.raw_text) AS repeated_records,
       (2000000 * invalid_records + records) // (2 * nullif(records, 0)) * 0.0001 AS invalid_pct
FROM feed_records r LEFT JOIN checked_records c ON c.record_id = r.record_id
GROUP BY r.feed, r.delivered_on
