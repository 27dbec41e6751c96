"""Backfill a loaded warehouse by reloading a date range."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dialhouse.functions.calendar import date_from_key, to_date
from dialhouse.functions.decimals import total
from dialhouse.operators.frames import union_all
from dialhouse.plans.star_load import ProgressCallback, extend_calendar
from dialhouse.plans.views import refresh_views
from dialhouse.schema import FACTS, Fact
from dialhouse.session import run_concurrently
from dialhouse.sources.feeds import Feeds
from dialhouse.sources.scratch import materialize, scratch_scope
from dialhouse.sources.store import Snapshot, Store
from dialhouse.warehouse.facts import (
    build_fact,
    get_rejected_events,
    compute_event_stats,
)
from dialhouse.warehouse.layout import Star, rejected_rows, require_star_schema, stored


def backfill_date_range(
    store: Store,
    feeds: Feeds,
    start_date: date,
    end_date: date,
    progress: ProgressCallback | None = None,
) -> None:
    """Overwrite the facts and quarantined events in an inclusive date range with data from the feeds.

    Dates with no feed rows end up empty, and feed rows outside the range are ignored. Only the monthly
    partitions that overlap the range are rewritten, and their other dates keep their rows and keys.
    The four fact tables and the marts are updated atomically.
    """
    if start_date > end_date:
        raise ValueError(f"The range from {start_date} to {end_date} is reversed")
    start_month, end_month = (
        100 * day.year + day.month for day in (start_date, end_date)
    )

    def select_events(fact: Fact) -> DataFrame:
        events = feeds[fact.feed.name].select(fact.feed.columns)
        return materialize(
            events.filter(to_date(fact.feed.time).between(start_date, end_date)),
            "reloaded",
        )

    with scratch_scope(), store.transaction() as transaction:
        require_star_schema(transaction)
        star = Star(transaction)
        events = dict(
            zip(
                FACTS,
                run_concurrently(
                    store.spark, (partial(select_events, fact) for fact in FACTS)
                ),
            )
        )

        def reload_fact(fact: Fact) -> None:
            if progress:
                progress(fact.name)
            table = stored(fact)
            months = [
                key
                for key in transaction.partitions(table)
                if start_month <= int(key) <= end_month
            ]
            in_range = date_from_key("date_key").between(start_date, end_date)
            dfs = [
                transaction.read(table, months).filter(~in_range),
                build_fact(fact, events[fact], star),
            ]
            transaction.replace_partitions(table, union_all(dfs), months)

        def reload_quarantine(fact: Fact) -> None:
            table = rejected_rows(fact)
            in_range = to_date(fact.feed.time).between(start_date, end_date)
            out_of_range_df = transaction.read(table).filter(~in_range.eqNullSafe(True))
            transaction.replace(
                table,
                union_all(
                    [out_of_range_df, get_rejected_events(fact, events[fact], star)]
                ),
            )

        def update_calendar() -> None:
            event_stats = union_all(
                compute_event_stats(fact, events[fact]) for fact in FACTS
            )
            extend_calendar(transaction, materialize(event_stats, "tally"))

        steps = (
            partial(step, fact)
            for step in (reload_fact, reload_quarantine)
            for fact in FACTS
        )
        run_concurrently(store.spark, [*steps, update_calendar])
    refresh_views(Star(store.snapshot()))


def compare_daily_counts(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return rows_before, rows_after and the measure total in `after` for each fact table and date_key."""
    fact_rows = union_all(
        snapshot[fact.name].selectExpr(
            f"'{fact.name}' AS table_name",
            "date_key",
            f"{fact.measure} AS measure",
            f"{is_after} AS later",
        )
        for snapshot, is_after in ((before, False), (after, True))
        for fact in FACTS
    )
    return fact_rows.groupBy("table_name", "date_key").agg(
        expr("count_if(NOT later) AS rows_before"),
        expr("count_if(later) AS rows_after"),
        total("measure", where="later").alias("total"),
    )
