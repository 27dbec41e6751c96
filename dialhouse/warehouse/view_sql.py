"""Spark SQL definitions of the published views, which can be queried without this library.

Fact tables are partitioned by month, but the partition column is hidden from readers. Two things keep
partition pruning working. Each fact view takes its date_key from a generated list of the days in its
months, so a filter on that key triggers dynamic partition pruning. And dim_date derives its calendar
columns from the key, so Spark propagates filters on them across the join to the fact table.
"""

from __future__ import annotations

from collections.abc import Sequence

from dialhouse.functions.calendar import date_from_key_sql
from dialhouse.functions.decimals import TOTAL_DECIMAL_TYPE, ratio_sql
from dialhouse.schema import DIM_DATE, Fact, Table

_DATE_KEY_EXPRESSIONS = {
    "full_date": date_from_key_sql("date_key"),
    "year": "smallint(date_key div 10000)",
    "quarter": "smallint((date_key div 100 % 100 + 2) div 3)",
    "month": "smallint(date_key div 100 % 100)",
    "day": "smallint(date_key % 100)",
}

# SQL equivalents of the marts in `warehouse.marts`. {db} is a placeholder for the database name.
MART_SQL = {
    "v_kpi_monthly": f"""
        WITH per_subscriber AS (
            SELECT date_key div 100 AS month_key, coalesce(tariff_name, 'UNKNOWN') AS tariff_name,
                   subscriber_key, sum(revenue_amount) AS revenue
            FROM {{db}}.fact_usage LEFT JOIN {{db}}.dim_tariff USING (tariff_key) GROUP BY ALL),
        totals AS (
            SELECT month_key, tariff_name, coalesce(segment, 'UNKNOWN') AS segment,
                   count(*) AS active_subscribers, CAST(sum(revenue) AS {TOTAL_DECIMAL_TYPE}) AS total_revenue
            FROM per_subscriber JOIN {{db}}.dim_subscriber USING (subscriber_key) GROUP BY ALL)
        SELECT smallint(month_key div 100) AS year, smallint(month_key % 100) AS month, tariff_name, segment,
               active_subscribers, total_revenue,
               {ratio_sql("total_revenue", "active_subscribers", 4, 28)} AS arpu
        FROM totals""",
    "v_churn_monthly": f"""
        WITH cohorts AS (
            SELECT add_months(trunc(date_sub(activation_date, 1), 'month'), 1) AS first_live,
                   trunc(deactivation_date, 'month') AS departed, count(*) AS members
            FROM {{db}}.dim_subscriber GROUP BY ALL),
        spans AS (
            SELECT first_live, members,
                   least(departed, (SELECT trunc(max(full_date), 'month') FROM {{db}}.dim_date)) AS last_live
            FROM cohorts),
        base AS (
            SELECT add_months(first_live, age) AS month_start, sum(members) AS base_subscribers
            FROM (SELECT * FROM spans WHERE first_live <= last_live)
            LATERAL VIEW explode(sequence(0, int(months_between(last_live, first_live)))) AS age
            GROUP BY ALL),
        churn AS (SELECT departed AS month_start, sum(members) AS churned FROM cohorts GROUP BY ALL)
        SELECT year(month_start) AS year, month(month_start) AS month, base_subscribers,
               coalesce(churned, 0) AS churned_subscribers,
               {ratio_sql("100BD * coalesce(churned, 0)", "base_subscribers", 4, 18)} AS churn_rate_pct
        FROM base LEFT JOIN churn USING (month_start) ORDER BY year, month""",
    "v_network_daily": f"""
        WITH per_cell AS (
            SELECT date_key, cell_key, sum(traffic_mb) AS traffic,
                   sum(success_ratio) AS successes, count(success_ratio) AS with_successes,
                   sum(drop_ratio) AS drops, count(drop_ratio) AS with_drops
            FROM {{db}}.fact_network_kpi GROUP BY ALL)
        SELECT {date_from_key_sql("date_key")} AS date, technology, region,
               CAST(sum(traffic) AS {TOTAL_DECIMAL_TYPE}) AS traffic_mb,
               {ratio_sql("sum(successes)", "sum(with_successes)", 4, 9)} AS avg_success_ratio,
               {ratio_sql("sum(drops)", "sum(with_drops)", 4, 9)} AS avg_drop_ratio
        FROM per_cell JOIN {{db}}.dim_cell_site USING (cell_key) LEFT JOIN {{db}}.dim_geo USING (geo_key)
        GROUP BY date_key, technology, region""",
}


def build_table_sql(table: Table, source: str, months: Sequence[str]) -> str:
    """Build a query for the table's declared columns from `source`, which holds its rows for `months`."""
    if isinstance(table, Fact) and months:
        columns = (
            f"{'days' if name == 'date_key' else 'stored'}.{name}"
            for name in table.columns
        )
        days_in_month = f"day(last_day({date_from_key_sql('(month_key * 100 + 1)')}))"
        return f"""
            SELECT /*+ BROADCAST(days) */ {", ".join(columns)}
            FROM {source} AS stored
            JOIN (SELECT month_key,
                         explode(sequence(month_key * 100 + 1, month_key * 100 + {days_in_month})) AS date_key
                  FROM explode(array({", ".join(months)})) AS months (month_key)) AS days
              ON stored.month_key = days.month_key AND stored.date_key = days.date_key"""
    derived_columns = _DATE_KEY_EXPRESSIONS if table is DIM_DATE else {}
    columns = (f"{derived_columns.get(name, name)} AS {name}" for name in table.columns)
    return f"SELECT {', '.join(columns)} FROM {source}"
