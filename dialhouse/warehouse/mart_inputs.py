"""Input data for the marts, read either from a stored warehouse or directly from the feeds.

The marts use keys only for joins and never output them, so the feed implementation substitutes business
codes for surrogate keys and reports can run without a load. Both implementations give the same results.
"""

from __future__ import annotations

from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from dialhouse.functions.calendar import date_from_key, to_date, start_of_day, month_key
from dialhouse.functions.labels import clean_location_columns
from dialhouse.schema import FACT_NETWORK_KPI, PERCENT
from dialhouse.sources.feeds import Feeds
from dialhouse.warehouse.accepted import filter_valid_measurements, filter_valid_usage
from dialhouse.warehouse.calendar import (
    get_column_date_ranges,
    get_overall_date_range,
    get_calendar_date_range,
)
from dialhouse.warehouse.dimensions import with_location_names
from dialhouse.warehouse.facts import CALL_RATIOS, HAS_RATIO_OVERFLOW, with_call_ratios
from dialhouse.warehouse.layout import Star


class MartInputs(Protocol):
    """Interface for the marts' source data.

    Usage and measurements may reference unknown subscribers or cells; the marts' joins drop those rows.
    """

    def usage(self, years: range | None = None) -> DataFrame:
        """Return month_key, subscriber_key, tariff_key and revenue_amount for usage events in `years`."""

    def measurements(self, since: date | None = None) -> DataFrame:
        """Return date, cell_key, traffic_mb, success_ratio and drop_ratio for measurements on or after `since`."""

    def measured_days(self) -> DataFrame:
        """Return the distinct dates with measurements, valid or not, using a single-column scan."""

    def subscribers(self, *attributes: str) -> DataFrame:
        """Return subscriber_key and the requested attributes for each subscriber."""

    def tariffs(self) -> DataFrame:
        """Return tariff_key and tariff_name for each tariff."""

    def cells(self) -> DataFrame:
        """Return cell_key, technology and region for each cell."""

    def calendar_span(self) -> DataFrame:
        """Return one row with the calendar's first_day and last_day."""


class StarMartInputs:
    """`MartInputs` backed by a stored warehouse."""

    def __init__(self, star: Star):
        self._star = star

    def usage(self, years: range | None = None) -> DataFrame:
        usage = self._star.with_storage_columns("fact_usage")
        if years is not None:
            usage = usage.filter(
                col("month_key").between(100 * years.start, 100 * years.stop)
            )
        return usage.select(
            "month_key", "subscriber_key", "tariff_key", "revenue_amount"
        )

    def measurements(self, since: date | None = None) -> DataFrame:
        measurements = self._star.published(FACT_NETWORK_KPI).select(
            date_from_key("date_key").alias("date"),
            "cell_key",
            "traffic_mb",
            *CALL_RATIOS,
        )
        return measurements.filter(col("date") >= since) if since else measurements

    def measured_days(self) -> DataFrame:
        return (
            self._star["fact_network_kpi"]
            .select(date_from_key("date_key").alias("date"))
            .distinct()
        )

    def subscribers(self, *attributes: str) -> DataFrame:
        return self._star["dim_subscriber"].select("subscriber_key", *attributes)

    def tariffs(self) -> DataFrame:
        return self._star["dim_tariff"].select("tariff_key", "tariff_name")

    def cells(self) -> DataFrame:
        cells = with_location_names(self._star["dim_cell_site"], self._star["dim_geo"])
        return cells.select("cell_key", "technology", "region")

    def calendar_span(self) -> DataFrame:
        return get_calendar_date_range(self._star["dim_date"])


class FromFeeds:
    """`MartInputs` backed by the source feeds."""

    def __init__(self, feeds: Feeds):
        self._feeds = feeds

    def usage(self, years: range | None = None) -> DataFrame:
        usage = filter_valid_usage(self._feeds)
        if years is not None:
            start_ts, end_ts = (
                start_of_day(date(year, 1, 1)) for year in (years.start, years.stop)
            )
            usage = usage.filter(
                (col("event_ts") >= start_ts) & (col("event_ts") < end_ts)
            )
        return usage.select(
            month_key("event_ts").alias("month_key"),
            expr("subscriber_id AS subscriber_key"),
            expr("tariff_code AS tariff_key"),
            "revenue_amount",
        )

    def measurements(self, since: date | None = None) -> DataFrame:
        measurements = filter_valid_measurements(self._feeds)
        return (
            with_call_ratios(
                measurements.filter(col("kpi_ts") >= start_of_day(since))
                if since
                else measurements
            )
            .filter(f"({HAS_RATIO_OVERFLOW}) IS NOT TRUE")
            .select(
                to_date("kpi_ts").alias("date"),
                expr("cell_id AS cell_key"),
                "traffic_mb",
                *(
                    expr(f"try_cast({name} AS {PERCENT}) AS {name}")
                    for name in CALL_RATIOS
                ),
            )
        )

    def measured_days(self) -> DataFrame:
        return (
            self._feeds["network_kpi"]
            .select(to_date("kpi_ts").alias("date"))
            .dropna()
            .distinct()
        )

    def subscribers(self, *attributes: str) -> DataFrame:
        members = self._feeds.members("subscribers", *attributes)
        return members.withColumnRenamed("subscriber_id", "subscriber_key")

    def tariffs(self) -> DataFrame:
        members = self._feeds.members("tariffs", "tariff_name")
        return members.withColumnRenamed("tariff_code", "tariff_key")

    def cells(self) -> DataFrame:
        members = self._feeds.members("cell_sites", "technology", "country", "region")
        return members.select(
            expr("cell_id AS cell_key"),
            "technology",
            clean_location_columns()["region"].alias("region"),
        )

    def calendar_span(self) -> DataFrame:
        return get_overall_date_range(get_column_date_ranges(self._feeds))
