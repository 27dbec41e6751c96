"""Small tables of edge cases that tend to break queries. All data, including the corrupt CSV, is synthetic.

They cover widespread nulls, duplicates, near-identical codes, skew (one subscriber and one cell with a
third of the events), extreme amounts, and timestamps on and just either side of every relevant boundary.
"""

import random
from datetime import date, datetime, timedelta

from dialhouse.schema import FEEDS

ANCHOR_TIMESTAMPS = [
    datetime(2023, 12, 31, 23, 30),
    datetime(2024, 2, 29, 23, 0),
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 11, 3, 0, 30),
    datetime(2025, 3, 31, 23, 30),
    datetime(2025, 4, 30, 22, 0),
    datetime(2026, 3, 8, 2, 0),
    datetime(2026, 10, 2, 0, 0),
    datetime(2026, 11, 30, 23, 0),
    datetime(2026, 12, 31, 23, 0),
]
OFFSET_SECONDS = [
    0,
    0,
    1,
    900,
    1799,
    1800,
    1801,
    3600,
    5400,
    7200,
    7201,
    10800,
    14400,
    604800,
    1209600,
]
DAYS = [
    None,
    "2022-05-17",
    "2024-01-01",
    "2024-01-02",
    "2024-02-29",
    "2024-03-01",
    "2024-03-10",
]
DAYS += ["2025-04-01", "2026-10-01", "2026-10-02", "2026-12-31", "2027-01-01"]
DELIVERY_DAYS = [date(2027, 1, 4), date(2027, 1, 5), date(2027, 1, 7)]
AMOUNTS = [
    None,
    "0",
    "0.0001",
    "-0.0003",
    "1.0001",
    "2.5",
    "-7.125",
    "100",
    "333.3333",
    "1024",
    "4096",
]
TEXTS = [
    None,
    "",
    " padded ",
    "NULL",
    'say "hi", twice',
    "two\nlines",
    "back\\slash",
    "ёж 😀",
    "x" * 501,
]
LOCATIONS = [
    {"country": country, "region": region, "city": city}
    for country in (None, "", "Aland", "Aland", "Borea")
    for region in (None, "", "North", "north")
    for city in (None, "", "Alpha")
]
CORRUPT_FIELDS = [
    'a"b',
    '"open',
    '""',
    "12.5",
    "1e3",
    " 1",
    "2027",
    "2026-02-30",
    "2026-01-01 24:00:00",
]
CORRUPT_FIELDS += [
    "yes",
    "x" * 501,
    "1,2",
    "99999999999999.99995",
    "2147483648",
    "+0007",
    "1.",
    "٣",
    "5\n",
]


def generate_edge_case_tables(seed=11):
    """Generate all twelve input tables as lists of rows, keyed by table name."""
    choice = random.Random(seed).choice

    def random_code(prefix, known_count):
        invalid = [
            None,
            "",
            f"{prefix}1 ",
            f"{prefix.lower()}1",
            f"{prefix}{known_count + 1}",
            f"{prefix}{known_count + 2}",
        ]
        valid = [f"{prefix}{number}" for number in range(1, known_count + 1)]
        return choice(
            choice(
                [invalid, valid, valid, valid, valid, valid[:1], valid[:1], valid[:1]]
            )
        )

    def random_timestamp():
        base_ts = choice(ANCHOR_TIMESTAMPS) + timedelta(seconds=choice(OFFSET_SECONDS))
        return choice(
            [base_ts] * 12
            + [base_ts + timedelta.resolution, base_ts - timedelta.resolution, None]
        )

    def random_amount():
        return choice(AMOUNTS * 8 + ["99999999999999.9999"])

    def with_duplicates(rows):
        return rows + [choice(rows) for _ in range(len(rows) // 8 + 1)]

    row_factories = {
        "subscribers": lambda: {
            "subscriber_id": random_code("S", 40),
            "msisdn": choice([None, "000", "0" * 21]),
            "customer_type": choice([None, "B2B"]),
            "segment": choice(
                [
                    None,
                    "",
                    "UNKNOWN",
                    "Mass",
                    "Mass",
                    "Youth",
                    "youth",
                    "Premium",
                    "Business",
                ]
            ),
            "status": choice([None, "ACTIVE"]),
            "activation_date": choice(DAYS + DAYS[1:4]),
            "deactivation_date": choice(DAYS + [None] * 10),
            **choice(LOCATIONS),
        },
        "tariffs": lambda: {
            "tariff_code": random_code("T", 5),
            "tariff_name": choice([None, "", "UNKNOWN", "Basic", "Basic"]),
            "is_active": choice([None, True, False]),
            "valid_from": choice(DAYS),
            **{
                price: choice(AMOUNTS)
                for price in ("monthly_fee", "voice_rate", "sms_rate", "data_rate")
            },
        },
        "services": lambda: {
            "service_code": choice(
                [None, "", "voice", "FAX", "TUNE", "SMS"] + ["VOICE", "DATA"] * 5
            ),
            "service_name": choice(TEXTS),
            "service_group": choice([None, "", "core"]),
            "is_recurring": choice([None, True, False]),
        },
        "channels": lambda: {
            "channel_code": random_code("P", 3),
            "channel_name": choice(TEXTS),
            "channel_type": choice([None, "online"]),
        },
        "cell_sites": lambda: {
            "cell_id": random_code("C", 12),
            "technology": choice([None, "4g", "x" * 11, "4G", "4G", "4G"]),
            "site_name": choice(TEXTS),
            **choice(LOCATIONS),
        },
        "usage_events": lambda: {
            "event_id": random_code("E", 900),
            "event_ts": random_timestamp(),
            "subscriber_id": random_code("S", 40),
            "tariff_code": random_code("T", 5),
            "service_code": row_factories["services"]()["service_code"],
            "cell_id": random_code("C", 12),
            "call_duration_sec": choice([None, 0, 1, 30, 59, -61, 2**31 - 1]),
            **{
                measure: random_amount()
                for measure in ("traffic_mb", "units", "revenue_amount")
            },
        },
        "billing": lambda: {
            "billing_id": random_code("B", 300),
            "op_ts": random_timestamp(),
            "subscriber_id": random_code("S", 40),
            "tariff_code": random_code("T", 5),
            "amount": random_amount(),
            "charge_type": choice(
                [None, "Monthly_Fee", "discount", "adjustment"] + ["monthly_fee"] * 4
            ),
            "description": choice(TEXTS),
        },
        "payments": lambda: {
            "payment_id": random_code("M", 300),
            "payment_ts": random_timestamp(),
            "subscriber_id": random_code("S", 40),
            "channel_code": random_code("P", 3),
            "amount": random_amount(),
            "payment_method": choice([None, "", "card"]),
            "status": choice(
                [None, "success", "FAILED", "FAILED", "SUCCESS", "SUCCESS", "SUCCESS"]
            ),
        },
        "network_kpi": lambda: {
            "kpi_id": random_code("K", 500),
            "kpi_ts": random_timestamp(),
            "cell_id": random_code("C", 12),
            "traffic_mb": random_amount(),
            "call_attempts": choice(
                [None, 0, -5, 1, 100, 800, 20000, 20000, 2**33, 4 * 10**14]
            ),
            "call_successes": choice(
                [None, 0, 1, 10, 89, 90, 799, 199999, 2**33, 10**14 + 2 * 10**10]
            ),
            "call_drops": choice([None, 0, 1, -1, 3, -10]),
        },
    }

    def make_master_rows(name, codes):
        return with_duplicates(
            [
                row_factories[name]() | {FEEDS[name].key: code}
                for code in [None, "", *codes]
            ]
        )

    def sequential_codes(prefix, count):
        return [f"{prefix}{number}" for number in range(1, count + 1)]

    def to_csv_field(value):
        if value is None:
            return ""
        text = str(
            value.replace(microsecond=0) if isinstance(value, datetime) else value
        )
        unquoted = text and not set(text) & set('",\n') and choice([True, True, False])
        return text if unquoted else '"' + text.replace('"', '""') + '"'

    def make_feed_record(name):
        row = row_factories[name]()
        fields = [to_csv_field(row.get(column)) for column in FEEDS[name].columns]
        if choice([True, False, False, False]):
            fields[choice(range(len(fields)))] = choice(CORRUPT_FIELDS)
        return {
            "feed": choice([name] * 50 + [name.upper()]),
            "file_name": f"{name}.csv",
            "delivered_on": choice(DELIVERY_DAYS),
            "record_no": choice(range(1, 30)),
            "raw_text": choice([",".join(fields)] * 50 + [""]),
        }

    updates = with_duplicates(
        [
            row_factories["subscribers"]() | {"delivered_on": choice(DELIVERY_DAYS)}
            for _ in range(120)
        ]
    )
    feed_records = with_duplicates(
        [make_feed_record(name) for name in [*FEEDS] * 25 + ["usage_events"] * 250]
    )
    event_counts = {
        "usage_events": 1500,
        "billing": 400,
        "payments": 400,
        "network_kpi": 900,
    }
    return {
        "subscribers": make_master_rows(
            "subscribers", sequential_codes("S", 40) + ["idle", "quiet", "é"]
        ),
        "tariffs": make_master_rows("tariffs", sequential_codes("T", 5)),
        "services": make_master_rows("services", ["VOICE", "SMS", "DATA", "TUNE"]),
        "channels": make_master_rows("channels", sequential_codes("P", 3)),
        "cell_sites": make_master_rows(
            "cell_sites", sequential_codes("C", 12) + ["unused"]
        ),
        **{
            name: with_duplicates([row_factories[name]() for _ in range(count)])
            for name, count in event_counts.items()
        },
        "subscriber_updates": [
            row | {"update_id": number} for number, row in enumerate(updates)
        ],
        "feed_records": [
            row | {"record_id": number} for number, row in enumerate(feed_records)
        ],
        "cell_outages": [
            {
                "outage_id": number,
                "cell_id": random_code("C", 12),
                "start_ts": (start := random_timestamp()),
                "end_ts": choice(
                    [random_timestamp(), None, datetime(9999, 12, 31)]
                    + [start and start + timedelta(seconds=choice(OFFSET_SECONDS))] * 12
                ),
            }
            for number in range(70)
        ],
    }
