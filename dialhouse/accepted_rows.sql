-- Definitions shared by the statements in the packages' sql folders.
--
-- DuckDB divides decimals as doubles, so the statements round quotients with integers:
-- (2 * n + sign(n) * d) // (2 * d) is n / d rounded with ties away from zero.
WITH known_subscribers AS (SELECT DISTINCT * FROM subscribers WHERE subscriber_id <> ''),
known_tariffs AS (SELECT DISTINCT * FROM tariffs WHERE tariff_code <> ''),
known_services AS (SELECT DISTINCT * FROM services WHERE service_code <> ''),
known_channels AS (SELECT DISTINCT * FROM channels WHERE channel_code <> ''),
known_cells AS (SELECT DISTINCT * FROM cell_sites WHERE cell_id <> ''),
reporting_months AS (
    SELECT month::DATE AS month_start
    FROM generate_series(DATE '2024-01-01', DATE '2026-12-01', INTERVAL 1 MONTH) AS months(month)
),
accepted_usage AS (
    SELECT u.*, s.segment, s.activation_date, s.deactivation_date, v.service_group,
           u.event_ts::DATE AS day, date_trunc('month', u.event_ts)::DATE AS month_start,
           coalesce(u.revenue_amount, 0) AS revenue, coalesce(u.traffic_mb, 0) AS traffic
    FROM usage_events u
    JOIN known_subscribers s USING (subscriber_id)
    JOIN known_services v USING (service_code)
    WHERE u.event_ts IS NOT NULL
),
accepted_charges AS (
    SELECT b.*, s.segment, date_trunc('month', b.op_ts)::DATE AS month_start
    FROM billing b JOIN known_subscribers s USING (subscriber_id)
    WHERE b.op_ts IS NOT NULL AND b.amount IS NOT NULL
),
accepted_payments AS (
    SELECT p.*, date_trunc('month', p.payment_ts)::DATE AS month_start
    FROM payments p JOIN known_subscribers USING (subscriber_id)
    WHERE p.payment_ts IS NOT NULL AND p.amount IS NOT NULL
),
measurements AS (
    SELECT *, date_trunc('hour', kpi_ts) AS hour_start,
           if(call_attempts > 0,
              (20000 * call_successes::HUGEINT + sign(call_successes) * call_attempts)
              // (2 * call_attempts::HUGEINT), NULL) AS success_hundredths,
           if(call_attempts > 0,
              (20000 * call_drops::HUGEINT + sign(call_drops) * call_attempts)
              // (2 * call_attempts::HUGEINT), NULL) AS drop_hundredths,
           coalesce(greatest(abs(success_hundredths), abs(drop_hundredths)) >= 100000, false)
               AS overflows
    FROM network_kpi
),
cell_measurements AS (
    SELECT m.*, c.technology, if(c.country <> '', nullif(c.region, ''), NULL) AS region
    FROM measurements m JOIN known_cells c USING (cell_id)
    WHERE m.kpi_ts IS NOT NULL
),
screened_events AS (
    SELECT 'fact_usage' AS table_name, 'usage_events' AS feed, event_id AS row_id,
           event_ts AS row_ts, subscriber_id AS code, revenue_amount AS measure,
           CASE WHEN event_ts IS NULL THEN 'no_timestamp'
                WHEN s.subscriber_id IS NULL THEN 'unknown_subscriber'
                WHEN v.service_code IS NULL THEN 'unknown_service' END AS reason
    FROM usage_events
    LEFT JOIN known_subscribers s USING (subscriber_id)
    LEFT JOIN known_services v USING (service_code)
    UNION ALL
    SELECT 'fact_billing', 'billing', billing_id, op_ts, subscriber_id, amount,
           CASE WHEN op_ts IS NULL THEN 'no_timestamp'
                WHEN s.subscriber_id IS NULL THEN 'unknown_subscriber'
                WHEN amount IS NULL THEN 'no_amount' END
    FROM billing LEFT JOIN known_subscribers s USING (subscriber_id)
    UNION ALL
    SELECT 'fact_payment', 'payments', payment_id, payment_ts, subscriber_id, amount,
           CASE WHEN payment_ts IS NULL THEN 'no_timestamp'
                WHEN s.subscriber_id IS NULL THEN 'unknown_subscriber'
                WHEN amount IS NULL THEN 'no_amount' END
    FROM payments LEFT JOIN known_subscribers s USING (subscriber_id)
    UNION ALL
    SELECT 'fact_network_kpi', 'network_kpi', kpi_id, kpi_ts, cell_id, traffic_mb,
           CASE WHEN kpi_ts IS NULL THEN 'no_timestamp'
                WHEN c.cell_id IS NULL THEN 'unknown_cell'
                WHEN overflows THEN 'ratio_overflow' END
    FROM measurements LEFT JOIN known_cells c USING (cell_id)
),
-- Prices are worked out in whole numbers: amounts in ten-thousandths and factors in percent.
priced_usage AS (
    SELECT *, ((2 * n + sign(n) * d) // (2 * d))::DECIMAL(28, 0) * 0.0001 AS rated_amount
    FROM (
        SELECT u.*,
               CASE service_code
                   WHEN 'VOICE' THEN coalesce(call_duration_sec, 0)
                       * (voice_rate * 10000::HUGEINT)::HUGEINT
                       * CASE segment WHEN 'Youth' THEN 120 WHEN 'Premium' THEN 170
                                      WHEN 'Business' THEN 200 ELSE 100 END
                       * [85, 90, 100, 95, 105, 110, 115, 120, 105, 110, 115, 135][month(event_ts)]
                       * CASE year(event_ts) WHEN 2024 THEN 85 WHEN 2026 THEN 120 ELSE 100 END
                   WHEN 'SMS' THEN (coalesce(units, 0) * 10000::HUGEINT)::HUGEINT
                       * (sms_rate * 10000::HUGEINT)::HUGEINT * 100
                   WHEN 'DATA' THEN (traffic * 10000::HUGEINT)::HUGEINT
                       * (data_rate * 10000::HUGEINT)::HUGEINT
                       * if(month_start = DATE '2025-04-01', 85, 100)
               END AS n,
               if(service_code = 'VOICE', 60, 1) * 1000000::HUGEINT AS d
        FROM accepted_usage u LEFT JOIN known_tariffs USING (tariff_code)
    )
),
settled_updates AS (
    SELECT * FROM (SELECT DISTINCT * EXCLUDE (update_id) FROM subscriber_updates)
    WHERE subscriber_id <> ''
    QUALIFY count(*) OVER (PARTITION BY subscriber_id, delivered_on) = 1
),
-- Each feed's columns as name:type, where a number stands for text of at most that length.
feed_layouts AS (
    SELECT feed, regexp_split_to_array(layout, '\s+') AS layout
    FROM (VALUES
        ('subscribers', 'subscriber_id:50 msisdn:20 customer_type:30 segment:50 status:30
            activation_date:date deactivation_date:date country:100 region:100 city:100'),
        ('tariffs', 'tariff_code:50 tariff_name:200 tariff_type:50 is_active:flag valid_from:date
            valid_to:date'),
        ('services', 'service_code:50 service_name:200 service_group:100 is_recurring:flag'),
        ('channels', 'channel_code:50 channel_name:200 channel_type:50'),
        ('cell_sites', 'cell_id:50 country:100 region:100 city:100 technology:10 site_name:200'),
        ('usage_events', 'event_id:64 event_ts:time subscriber_id:50 tariff_code:50 service_code:50
            cell_id:50 call_duration_sec:int traffic_mb:amount units:amount revenue_amount:amount'),
        ('billing', 'billing_id:64 op_ts:time subscriber_id:50 tariff_code:50 amount:amount
            charge_type:50 description:500'),
        ('payments', 'payment_id:64 payment_ts:time subscriber_id:50 channel_code:50 amount:amount
            payment_method:50 status:30'),
        ('network_kpi', 'kpi_id:64 kpi_ts:time cell_id:50 traffic_mb:amount call_attempts:bigint
            call_successes:bigint call_drops:bigint')
    ) AS layouts(feed, layout)
),
split_records AS (
    SELECT r.*, l.layout,
           regexp_full_match(raw_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_quoted,
           [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') WHEN f <> '' THEN f END
            FOR f IN regexp_extract_all(raw_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM feed_records r LEFT JOIN feed_layouts l USING (feed)
    WHERE record_no <> 1
),
field_faults AS (
    SELECT record_id, name AS column_name, if(kind < 'a', 'too_long', 'bad_value') AS reason
    FROM (
        SELECT record_id, generate_subscripts(layout, 1) AS position, unnest(f) AS v,
               split_part(unnest(layout), ':', 1) AS name, split_part(unnest(layout), ':', 2) AS kind
        FROM split_records WHERE well_quoted AND len(f) = len(layout)
    )
    WHERE v IS NOT NULL AND NOT coalesce(CASE kind
        WHEN 'flag' THEN lower(v) IN ('true', 'false', 't', 'f')
        WHEN 'int' THEN regexp_full_match(v, '[+-]?[0-9]+') AND try_cast(v AS INTEGER) IS NOT NULL
        WHEN 'bigint' THEN regexp_full_match(v, '[+-]?[0-9]+') AND try_cast(v AS BIGINT) IS NOT NULL
        WHEN 'amount' THEN regexp_full_match(v, '[+-]?[0-9]+([.][0-9]+)?')
            AND abs(try_cast(v AS DECIMAL(38, 4))) < 100000000000000
        WHEN 'date' THEN v >= '0001' AND strftime(try_strptime(v, '%Y-%m-%d'), '%Y-%m-%d') = v
        WHEN 'time' THEN v >= '0001'
            AND strftime(try_strptime(v, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = v
        ELSE length(v) <= try_cast(kind AS INTEGER) END, false)
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY position) = 1
),
checked_records AS (
    SELECT r.*, x.column_name,
           CASE WHEN layout IS NULL THEN 'unknown_feed' WHEN NOT well_quoted THEN 'bad_quoting'
                WHEN len(f) <> len(layout) THEN 'field_count' ELSE x.reason END AS reason
    FROM split_records r LEFT JOIN field_faults x USING (record_id)
),
settled_records AS (
    SELECT * FROM (
        SELECT DISTINCT feed, delivered_on,
               [if(layout[i] LIKE '%:flag', lower(f[i][1]), f[i]) FOR i IN range(1, len(f) + 1)] AS f
        FROM checked_records WHERE reason IS NULL AND f[1] <> ''
    )
    QUALIFY count(*) OVER (PARTITION BY feed, delivered_on, f[1]) = 1
),
delivered_usage AS (
    SELECT record_id, f[1] AS event_id, try_cast(f[2] AS TIMESTAMP) AS event_ts,
           f[3] AS subscriber_id, f[4] AS tariff_code, f[5] AS service_code, f[6] AS cell_id,
           try_cast(f[7] AS INTEGER) AS call_duration_sec,
           try_cast(f[8] AS DECIMAL(18, 4)) AS traffic_mb, try_cast(f[9] AS DECIMAL(18, 4)) AS units,
           try_cast(f[10] AS DECIMAL(18, 4)) AS revenue_amount
    FROM checked_records WHERE feed = 'usage_events' AND reason IS NULL
),
-- The usage fact with business codes. Only delivered rows have a record_id.
usage_facts AS (
    SELECT u.record_id, strftime(event_ts, '%Y%m%d')::INTEGER AS date_key,
           hour(event_ts) * 10000 + minute(event_ts) * 100 AS time_key,
           subscriber_id, t.tariff_code, service_code, c.cell_id,
           coalesce(call_duration_sec, 0) AS call_duration_sec, coalesce(traffic_mb, 0) AS traffic_mb,
           coalesce(units, 0) AS units, coalesce(revenue_amount, 0) AS revenue_amount
    FROM (SELECT * FROM usage_events UNION ALL BY NAME SELECT * FROM delivered_usage) u
    JOIN known_subscribers USING (subscriber_id)
    JOIN known_services USING (service_code)
    LEFT JOIN known_tariffs t ON t.tariff_code = u.tariff_code
    LEFT JOIN known_cells c ON c.cell_id = u.cell_id
    WHERE event_ts IS NOT NULL
),
churn_months AS (
    SELECT year(m.month) AS year, month(m.month) AS month,
           (SELECT count(*) FROM known_subscribers
            WHERE activation_date <= m.month AND coalesce(deactivation_date >= m.month, true))
               AS base_subscribers,
           (SELECT count(*) FROM known_subscribers
            WHERE date_trunc('month', deactivation_date) = m.month) AS churned_subscribers
    FROM (
        SELECT unnest(generate_series(date_trunc('month', min(t)), max(t), INTERVAL 1 MONTH)) AS month
        FROM (
            SELECT event_ts AS t FROM usage_events UNION ALL SELECT op_ts FROM billing
            UNION ALL SELECT payment_ts FROM payments UNION ALL SELECT kpi_ts FROM network_kpi
            UNION ALL SELECT unnest([activation_date, deactivation_date]) FROM subscribers
        )
    ) m
),
churn_mart AS (
    SELECT *, (2000000 * churned_subscribers + base_subscribers) // (2 * base_subscribers) * 0.0001
        AS churn_rate_pct
    FROM churn_months WHERE base_subscribers > 0
),
network_mart AS (
    SELECT date, technology, region, traffic_mb,
           ((2 * s + sign(s) * s_rows) // (2 * nullif(s_rows, 0)))::BIGINT * 0.0001 AS avg_success_ratio,
           ((2 * d + sign(d) * d_rows) // (2 * nullif(d_rows, 0)))::BIGINT * 0.0001 AS avg_drop_ratio
    FROM (
        SELECT kpi_ts::DATE AS date, technology, region, sum(coalesce(traffic_mb, 0)) AS traffic_mb,
               100 * sum(success_hundredths) AS s, count(success_hundredths) AS s_rows,
               100 * sum(drop_hundredths) AS d, count(drop_hundredths) AS d_rows
        FROM cell_measurements WHERE NOT overflows GROUP BY ALL
    )
)
