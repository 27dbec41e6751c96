"""Registry of streaming jobs, each of which reads its input tables from a landing folder."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery

from dialhouse.sources.feeds import Feeds
from dialhouse.sources.store import Store
from dialhouse.streaming import network, payments, subscribers, usage
from dialhouse.streaming.runner import read_landing_stream


class StreamJob(NamedTuple):
    start: Callable[..., StreamingQuery]
    tables: tuple[str, ...]
    needs_masters: bool = True


STREAM_JOBS = {
    "fact_usage": StreamJob(
        usage.start_fact_append, ("feed_records",), needs_masters=False
    ),
    "kpi_monthly": StreamJob(usage.start_revenue_mart, ("usage_events",)),
    "data_cap_alerts": StreamJob(usage.start_data_cap_alerts, ("usage_events",)),
    "network_daily": StreamJob(network.start_network_mart, ("network_kpi",)),
    "cell_alerts": StreamJob(network.start_cell_alerts, ("network_kpi",)),
    "subscriber_upsert": StreamJob(
        subscribers.start_subscriber_upsert, ("subscriber_updates",)
    ),
    "payment_dedup": StreamJob(
        payments.start_payment_dedup, ("payments",), needs_masters=False
    ),
    "fee_payment_match": StreamJob(
        payments.start_fee_payment_match, ("billing", "payments")
    ),
}


def follow_landing_folder(
    name: str,
    landing_dir: str,
    masters: Feeds,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the named job from `STREAM_JOBS` on the Parquet files arriving in `<landing_dir>/<table>`."""
    job = STREAM_JOBS[name]
    streams = [
        read_landing_stream(store.spark, f"{landing_dir}/{table}", table)
        for table in job.tables
    ]
    inputs = [*streams, masters] if job.needs_masters else streams
    return job.start(*inputs, store, interval=interval)
