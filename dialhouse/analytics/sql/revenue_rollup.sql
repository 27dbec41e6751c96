SELECT grain, period_start, grouping(service_group) = 1 AS all_groups, service_group,
       count(*) AS events, count(DISTINCT subscriber_id) AS subscribers, sum(revenue) AS revenue
FROM (
    SELECT *, unnest(['month', 'quarter', 'year', 'total']) AS grain,
           unnest([month_start, date_trunc('quarter', day)::DATE, date_trunc('year', day)::DATE, NULL])
               AS period_start
    FROM accepted_usage
)
GROUP BY grain, period_start, ROLLUP (service_group)
