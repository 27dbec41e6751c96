WITH entries AS (
    SELECT subscriber_id, op_ts::DATE AS day, greatest(amount, 0) AS debt, -least(amount, 0) AS credit
    FROM accepted_charges
    UNION ALL
    SELECT subscriber_id, payment_ts::DATE, 0, amount FROM accepted_payments WHERE status = 'SUCCESS'
),
settled AS (
    SELECT *, DATE '2026-12-31' - day AS age,
           greatest(sum(credit) OVER (PARTITION BY subscriber_id), 0)
           - coalesce(sum(debt) OVER (PARTITION BY subscriber_id ORDER BY day
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS available
    FROM entries WHERE day <= '2026-12-31'
)
SELECT subscriber_id, sum(if(age <= 30, unpaid, 0)) AS due_0_30,
       sum(if(age BETWEEN 31 AND 60, unpaid, 0)) AS due_31_60,
       sum(if(age BETWEEN 61 AND 90, unpaid, 0)) AS due_61_90,
       sum(if(age > 90, unpaid, 0)) AS due_over_90, min(day) FILTER (unpaid > 0) AS oldest_unpaid,
       greatest(greatest(sum(credit), 0) - sum(debt), 0) AS unused_credit
FROM (SELECT *, debt - least(debt, greatest(available, 0)) AS unpaid FROM settled)
GROUP BY subscriber_id
