SELECT subscriber_id, count(*) AS events, avg((service_code = 'VOICE')::INTEGER) AS voice_share,
       avg((service_code = 'SMS')::INTEGER) AS sms_share, avg((service_code = 'DATA')::INTEGER) AS data_share
FROM accepted_usage GROUP BY subscriber_id
