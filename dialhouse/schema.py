"""Schema definitions for the input tables and the star schema.

Parsing, loading and validation are all driven by these definitions.
"""

from __future__ import annotations

from dataclasses import dataclass

AMOUNT = "decimal(18,4)"
PERCENT = "decimal(5,2)"
TIMESTAMP_NTZ = "timestamp_ntz"


@dataclass(frozen=True)
class Field:
    """A column with its Spark type and the constraints that its values should meet."""

    name: str
    type: str
    max_length: int | None = None
    required: bool = False
    default: bool | int | None = None


def text(name: str, max_length: int, required: bool = False) -> Field:
    """Define a string column of at most `max_length` code points."""
    return Field(name, "string", max_length, required)


@dataclass(frozen=True)
class Table:
    """A named table schema whose first column is the key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


@dataclass(frozen=True)
class EventFeed(Table):
    """A feed of timestamped events. `time_grain` is their time granularity in the warehouse."""

    time_grain: str = "minute"

    @property
    def time(self) -> str:
        return self.fields[1].name


@dataclass(frozen=True)
class Dimension(Table):
    """A dimension table with one row per business key of a master data feed."""

    feed: Table

    @property
    def code(self) -> str:
        return self.feed.key

    @property
    def has_place(self) -> bool:
        return "geo_key" in self.columns


@dataclass(frozen=True)
class Fact(Table):
    """A fact table with one row per accepted event. Loads are reconciled on its `measure`."""

    feed: EventFeed
    measure: str

    @property
    def dimensions(self) -> list[Dimension]:
        """The dimensions that this fact references, looked up by an event's business keys."""
        return [dimension for dimension in DIMENSIONS if dimension.key in self.columns]

    @property
    def required_dimensions(self) -> list[Dimension]:
        """The dimensions in which an event must have a match. The first is the entity it belongs to."""
        required_columns = {field.name for field in self.fields if field.required}
        return [
            dimension
            for dimension in self.dimensions
            if dimension.key in required_columns
        ]


LOCATION_FIELDS = (text("country", 100), text("region", 100), text("city", 100))

# The nine feeds, with their columns in file order.
SUBSCRIBERS = Table(
    "subscribers",
    (
        text("subscriber_id", 50),
        text("msisdn", 20),
        text("customer_type", 30),
        text("segment", 50),
        text("status", 30),
        Field("activation_date", "date"),
        Field("deactivation_date", "date"),
        *LOCATION_FIELDS,
    ),
)
TARIFFS = Table(
    "tariffs",
    (
        text("tariff_code", 50),
        text("tariff_name", 200),
        text("tariff_type", 50),
        Field("is_active", "boolean", default=True),
        Field("valid_from", "date"),
        Field("valid_to", "date"),
    ),
)
SERVICES = Table(
    "services",
    (
        text("service_code", 50),
        text("service_name", 200),
        text("service_group", 100),
        Field("is_recurring", "boolean", default=False),
    ),
)
CHANNELS = Table(
    "channels",
    (text("channel_code", 50), text("channel_name", 200), text("channel_type", 50)),
)
CELL_SITES = Table(
    "cell_sites",
    (
        text("cell_id", 50),
        *LOCATION_FIELDS,
        text("technology", 10),
        text("site_name", 200),
    ),
)

USAGE_MEASURES = (
    Field("call_duration_sec", "int", default=0),
    Field("traffic_mb", AMOUNT, default=0),
    Field("units", AMOUNT, default=0),
    Field("revenue_amount", AMOUNT, default=0),
)
NETWORK_MEASURES = (
    Field("traffic_mb", AMOUNT, default=0),
    Field("call_attempts", "bigint", default=0),
    Field("call_successes", "bigint", default=0),
    Field("call_drops", "bigint", default=0),
)

USAGE_EVENTS = EventFeed(
    "usage_events",
    (
        text("event_id", 64),
        Field("event_ts", TIMESTAMP_NTZ),
        text("subscriber_id", 50),
        text("tariff_code", 50),
        text("service_code", 50),
        text("cell_id", 50),
        *USAGE_MEASURES,
    ),
)
BILLING = EventFeed(
    "billing",
    (
        text("billing_id", 64),
        Field("op_ts", TIMESTAMP_NTZ),
        text("subscriber_id", 50),
        text("tariff_code", 50),
        Field("amount", AMOUNT),
        text("charge_type", 50),
        text("description", 500),
    ),
)
PAYMENTS = EventFeed(
    "payments",
    (
        text("payment_id", 64),
        Field("payment_ts", TIMESTAMP_NTZ),
        text("subscriber_id", 50),
        text("channel_code", 50),
        Field("amount", AMOUNT),
        text("payment_method", 50),
        text("status", 30),
    ),
)
NETWORK_KPI = EventFeed(
    "network_kpi",
    (
        text("kpi_id", 64),
        Field("kpi_ts", TIMESTAMP_NTZ),
        text("cell_id", 50),
        *NETWORK_MEASURES,
    ),
    time_grain="hour",
)

MASTER_FEEDS = (SUBSCRIBERS, TARIFFS, SERVICES, CHANNELS, CELL_SITES)
EVENT_FEEDS = (USAGE_EVENTS, BILLING, PAYMENTS, NETWORK_KPI)
FEEDS = {feed.name: feed for feed in (*MASTER_FEEDS, *EVENT_FEEDS)}

# Additional input tables: the price list, incremental deliveries and outage tickets.
PRICED_TARIFFS = Table(
    "tariffs",
    (
        *TARIFFS.fields,
        Field("monthly_fee", AMOUNT),
        Field("voice_rate", AMOUNT),
        Field("sms_rate", AMOUNT),
        Field("data_rate", AMOUNT),
    ),
)
SUBSCRIBER_UPDATES = Table(
    "subscriber_updates",
    (Field("update_id", "bigint"), Field("delivered_on", "date"), *SUBSCRIBERS.fields),
)
FEED_RECORDS = Table(
    "feed_records",
    (
        Field("record_id", "bigint"),
        Field("feed", "string"),
        Field("file_name", "string"),
        Field("delivered_on", "date"),
        Field("record_no", "bigint"),
        Field("raw_text", "string"),
    ),
)
CELL_OUTAGES = Table(
    "cell_outages",
    (
        Field("outage_id", "bigint"),
        Field("cell_id", "string"),
        Field("start_ts", TIMESTAMP_NTZ),
        Field("end_ts", TIMESTAMP_NTZ),
        Field("cause", "string"),
    ),
)

# Tables that only the models use: cell coordinates, confirmed fraud and the promotion's control group.
CELL_LOCATIONS = Table(
    "cell_locations",
    (Field("cell_id", "string"), Field("latitude", AMOUNT), Field("longitude", AMOUNT)),
)
FRAUD_CASES = Table(
    "fraud_cases",
    (
        Field("case_id", "bigint"),
        Field("subscriber_id", "string"),
        Field("fraud_date", "date"),
        Field("kind", "string"),
    ),
)
HOLDOUT_TABLES = (
    Table("holdout_subscribers", SUBSCRIBERS.fields),
    Table("holdout_usage", (Field("usage_id", "bigint"), *USAGE_EVENTS.fields[1:])),
)
MODEL_TABLES = (CELL_LOCATIONS, FRAUD_CASES, *HOLDOUT_TABLES)
INPUT_TABLES = FEEDS | {
    table.name: table
    for table in (
        PRICED_TARIFFS,
        SUBSCRIBER_UPDATES,
        FEED_RECORDS,
        CELL_OUTAGES,
        *MODEL_TABLES,
    )
}

# The star schema: eight dimensions and four facts.
DIM_DATE = Table(
    "dim_date",
    (
        Field("date_key", "int", required=True),
        Field("full_date", "date", required=True),
        Field("year", "smallint", required=True),
        Field("quarter", "smallint", required=True),
        Field("month", "smallint", required=True),
        Field("day", "smallint", required=True),
        Field("is_month_start", "boolean", default=False),
        Field("is_month_end", "boolean", default=False),
        Field("is_weekend", "boolean", default=False),
    ),
)
DIM_TIME = Table(
    "dim_time",
    (
        Field("time_key", "int", required=True),
        Field("full_time", "string", required=True),
        Field("hour", "smallint", required=True),
        Field("minute", "smallint", required=True),
        Field("second", "smallint", required=True),
    ),
)
DIM_GEO = Table(
    "dim_geo",
    (
        Field("geo_key", "int", required=True),
        text("country", 100, required=True),
        text("region", 100),
        text("city", 100),
    ),
)
DIM_SUBSCRIBER = Dimension(
    "dim_subscriber",
    (
        Field("subscriber_key", "int", required=True),
        text("subscriber_id", 50, required=True),
        text("msisdn", 20, required=True),
        text("customer_type", 30),
        text("segment", 50),
        text("status", 30),
        Field("activation_date", "date"),
        Field("deactivation_date", "date"),
        Field("geo_key", "int"),
    ),
    feed=SUBSCRIBERS,
)
DIM_TARIFF = Dimension(
    "dim_tariff",
    (
        Field("tariff_key", "int", required=True),
        text("tariff_code", 50, required=True),
        text("tariff_name", 200, required=True),
        text("tariff_type", 50),
        Field("is_active", "boolean", default=True),
        Field("valid_from", "date"),
        Field("valid_to", "date"),
    ),
    feed=TARIFFS,
)
DIM_SERVICE = Dimension(
    "dim_service",
    (
        Field("service_key", "int", required=True),
        text("service_code", 50, required=True),
        text("service_name", 200, required=True),
        text("service_group", 100),
        Field("is_recurring", "boolean", default=False),
    ),
    feed=SERVICES,
)
DIM_CELL_SITE = Dimension(
    "dim_cell_site",
    (
        Field("cell_key", "int", required=True),
        text("cell_id", 50, required=True),
        Field("geo_key", "int"),
        text("technology", 10),
        text("site_name", 200),
    ),
    feed=CELL_SITES,
)
DIM_CHANNEL = Dimension(
    "dim_channel",
    (
        Field("channel_key", "int", required=True),
        text("channel_code", 50, required=True),
        text("channel_name", 200, required=True),
        text("channel_type", 50),
    ),
    feed=CHANNELS,
)
FACT_USAGE = Fact(
    "fact_usage",
    (
        Field("usage_key", "bigint", required=True),
        Field("date_key", "int", required=True),
        Field("time_key", "int", required=True),
        Field("tariff_key", "int"),
        Field("subscriber_key", "int", required=True),
        Field("service_key", "int", required=True),
        Field("cell_key", "int"),
        *USAGE_MEASURES,
    ),
    feed=USAGE_EVENTS,
    measure="revenue_amount",
)
FACT_BILLING = Fact(
    "fact_billing",
    (
        Field("billing_key", "bigint", required=True),
        Field("tariff_key", "int"),
        Field("date_key", "int", required=True),
        Field("subscriber_key", "int", required=True),
        Field("amount", AMOUNT, required=True),
        text("charge_type", 50),
        text("description", 500),
    ),
    feed=BILLING,
    measure="amount",
)
FACT_PAYMENT = Fact(
    "fact_payment",
    (
        Field("payment_key", "bigint", required=True),
        Field("subscriber_key", "int", required=True),
        Field("date_key", "int", required=True),
        Field("channel_key", "int"),
        Field("amount", AMOUNT, required=True),
        text("payment_method", 50),
        text("status", 30),
    ),
    feed=PAYMENTS,
    measure="amount",
)
FACT_NETWORK_KPI = Fact(
    "fact_network_kpi",
    (
        Field("kpi_key", "bigint", required=True),
        Field("date_key", "int", required=True),
        Field("time_key", "int", required=True),
        Field("cell_key", "int", required=True),
        *NETWORK_MEASURES,
        Field("success_ratio", PERCENT),
        Field("drop_ratio", PERCENT),
    ),
    feed=NETWORK_KPI,
    measure="traffic_mb",
)

DIMENSIONS = (DIM_SUBSCRIBER, DIM_TARIFF, DIM_SERVICE, DIM_CELL_SITE, DIM_CHANNEL)
FACTS = (FACT_USAGE, FACT_BILLING, FACT_PAYMENT, FACT_NETWORK_KPI)
STAR_TABLES = (DIM_DATE, DIM_TIME, DIM_GEO, *DIMENSIONS, *FACTS)
