SELECT event_id, event_ts, subscriber_id, tariff_code, service_code, rated_amount FROM priced_usage
