SELECT *, sum(charged - paid) OVER (PARTITION BY subscriber_id ORDER BY date) AS balance
FROM (
    SELECT subscriber_id, date, coalesce(charged, 0) AS charged, coalesce(paid, 0) AS paid
    FROM (SELECT subscriber_id, op_ts::DATE AS date, sum(amount) AS charged
          FROM accepted_charges GROUP BY ALL)
    FULL JOIN (SELECT subscriber_id, payment_ts::DATE AS date, sum(amount) AS paid
               FROM accepted_payments WHERE status = 'SUCCESS' GROUP BY ALL) USING (subscriber_id, date)
)
