"""Test models for holdout accuracy, recovery of injected effects, data leakage and edge cases."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import concat, expr, lit

from dialhouse.functions.calendar import shift_months
from dialhouse.models.churn import churn_prediction, predict_churn
from dialhouse.models.fraud import score_daily_anomalies, usage_fraud_scoring
from dialhouse.models.fraud_cases import (
    count_impossible_trips,
    fraud_case_prediction,
    evaluate_alarms,
)
from dialhouse.models.outages import detect_outages, outage_detection
from dialhouse.models.payments import payment_failure_risk, score_payments
from dialhouse.models.revenue import forecast_revenue, revenue_forecast
from dialhouse.models.segments import segment_subscribers, subscriber_clusters
from dialhouse.models.traffic import cell_traffic_forecast, forecast_traffic
from dialhouse.models.uplift import (
    USAGE_METRICS,
    compare_with_holdout,
    estimate_uplift,
    estimate_promotion_effects,
    promotion_uplift,
    aggregate_outcomes,
)
from dialhouse.operators.frames import create_literal_df, union_all
from dialhouse.sources.feeds import read_feeds
from tests.support import (
    SERVICES,
    assert_matches_sql,
    run_queries_concurrently,
    run_sql,
    read_reference_sql,
    subscriber,
    usage,
)

# Model query -> (reference SQL for the expected rows, prediction column, upper bound of the prediction).
MODELS = {
    churn_prediction: ("churn_outcomes", "score", 1),
    payment_failure_risk: ("payment_outcomes", "score", 1),
    outage_detection: ("ticketed_hours", "score", 1),
    subscriber_clusters: ("service_shares", "cluster", 4),
    cell_traffic_forecast: ("actual_traffic", "forecast_mb", math.inf),
    revenue_forecast: ("actual_revenue", "forecast_revenue", math.inf),
    usage_fraud_scoring: ("daily_behaviour", "score", math.inf),
}


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def held_out(spark, large_dir):
    futures = run_queries_concurrently(
        spark, {*MODELS, fraud_case_prediction} - {usage_fraud_scoring}, large_dir
    )
    return lambda query: futures[query].result().to_pandas()


@pytest.fixture(
    scope="module",
    params=[("shuffling_spark", "awkward_dir"), ("spark", "empty_dir")],
    ids=str,
)
def on_odd_input(request):
    session, data_dir = map(request.getfixturevalue, request.param)
    return data_dir, run_queries_concurrently(
        session, [*MODELS, promotion_uplift], data_dir
    )


@pytest.mark.parametrize("query", MODELS, ids=lambda query: query.__name__)
def test_models_return_expected_rows_with_finite_predictions(on_odd_input, query):
    (data_dir, futures), (sql_name, prediction_col, upper_bound) = (
        on_odd_input,
        MODELS[query],
    )
    table = futures[query].result()
    reference_sql = read_reference_sql(query, sql_name)
    assert_matches_sql(
        table.select(run_sql(data_dir, reference_sql)[0]), data_dir, reference_sql
    )
    assert all(
        math.isfinite(value) and 0 <= value <= upper_bound
        for value in table[prediction_col].to_pylist()
    )


def test_uplift_equals_observed_minus_expected_on_edge_cases(on_odd_input):
    for row in on_odd_input[1][promotion_uplift].result().to_pylist():
        if row["treated"]:
            magnitude = abs(row["observed"]) + abs(row["expected"])
            assert row["uplift"] == pytest.approx(
                row["observed"] - row["expected"], abs=1e-12 * magnitude
            )


@pytest.mark.parametrize(
    ("query", "label", "least_area"),
    [
        (churn_prediction, "churned", 0.72),
        (payment_failure_risk, "failed", 0.70),
        (outage_detection, "in_outage", 0.85),
        (fraud_case_prediction, "confirmed", 0.85),
    ],
)
def test_classifiers_meet_minimum_holdout_auc(held_out, query, label, least_area):
    scored_pdf = held_out(query)
    num_positives = scored_pdf[label].sum()
    u_statistic = (
        scored_pdf.score.rank()[scored_pdf[label]].sum()
        - num_positives * (num_positives + 1) / 2
    )
    assert (
        u_statistic / (num_positives * (len(scored_pdf) - num_positives)) >= least_area
    )


def test_clusters_explain_most_of_the_variance(held_out):
    clusters_pdf = held_out(subscriber_clusters)
    features = clusters_pdf[["voice_share", "sms_share", "data_share"]].assign(
        size=np.log(clusters_pdf.events)
    )
    features = (features - features.mean()) / features.std()
    residuals = features - features.groupby(clusters_pdf.cluster).transform("mean")
    assert set(clusters_pdf.cluster) == set(range(5))
    assert (residuals**2).to_numpy().sum() <= 0.35 * (features**2).to_numpy().sum()


def test_traffic_forecast_beats_cell_mean_baseline(held_out, large_dir):
    pdf = held_out(cell_traffic_forecast)
    cell_means_sql = "SELECT cell_id, avg(traffic_mb) FROM network_kpi WHERE kpi_ts < '2026-12-29' GROUP BY 1"
    baseline = pdf.cell_id.map(dict(run_sql(large_dir, cell_means_sql)[1])).fillna(0)
    assert (pdf.forecast_mb - pdf.actual_mb).abs().sum() <= 0.6 * (
        baseline - pdf.actual_mb
    ).abs().sum()


def test_revenue_forecast_error_is_within_tolerance(held_out):
    pdf = held_out(revenue_forecast).astype({"actual_revenue": float})
    assert (
        pdf.forecast_revenue - pdf.actual_revenue
    ).abs().sum() <= 0.17 * pdf.actual_revenue.sum()


# (model, key columns followed by the prediction column, future-data changes that must not affect it).
FUTURE_LEAKAGE_CASES = [
    (
        predict_churn,
        ["subscriber_id", "score"],
        {
            "subscribers": (
                "deactivation_date",
                "deactivation_date >= '2026-10-01'",
                "DATE '2026-10-15'",
            ),
            "usage_events": (
                "subscriber_id",
                "(event_ts < '2026-10-01') IS NOT TRUE",
                "'S2'",
            ),
            "payments": (
                "status",
                "(payment_ts < '2026-10-01') IS NOT TRUE",
                "'FAILED'",
            ),
        },
    ),
    (
        lambda feeds: score_payments(feeds).where(
            "payment_ts <= '2026-11-30 23:00:00'"
        ),
        ["payment_id", "subscriber_id", "payment_ts", "score"],
        {
            "payments": (
                "status",
                "payment_ts >= '2026-11-30 23:00:00' AND status = 'SUCCESS'",
                "'FAILED'",
            )
        },
    ),
    (
        lambda feeds: detect_outages(feeds).where("hour_start < '2026-12-01'"),
        ["cell_id", "hour_start", "score"],
        {
            "cell_outages": ("cell_id", "start_ts >= '2026-07-01'", "'C2'"),
            "network_kpi": ("call_successes", "kpi_ts >= '2026-12-01'", "0"),
        },
    ),
    (
        forecast_traffic,
        ["cell_id", "hour_start", "forecast_mb"],
        {
            "network_kpi": (
                "traffic_mb",
                "kpi_ts >= '2026-12-29' AND traffic_mb IS NOT NULL",
                "7",
            )
        },
    ),
    (
        forecast_revenue,
        ["segment", "month_start", "forecast_revenue"],
        {"usage_events": ("revenue_amount", "event_ts >= '2026-07-01'", "7")},
    ),
]


@pytest.mark.parametrize(("model", "columns", "changes"), FUTURE_LEAKAGE_CASES)
def test_future_data_does_not_leak_into_predictions(
    spark, awkward_dir, model, columns, changes
):
    feeds = read_feeds(spark, awkward_dir)
    modified_tables = {
        name: feeds[name].withColumn(
            column, expr(f"IF({condition}, {value}, {column})")
        )
        for name, (column, condition, value) in changes.items()
    }
    expected = model(feeds).select(columns).orderBy(columns).collect()
    actual = (
        model(feeds.replace(**modified_tables))
        .select(columns)
        .orderBy(columns)
        .collect()
    )
    assert expected and [row[:-1] for row in expected] == [row[:-1] for row in actual]
    assert [row[-1] for row in expected] == pytest.approx(
        [row[-1] for row in actual], rel=1e-7
    )


def test_identical_subscribers_share_a_cluster(make_feeds):
    feeds = make_feeds(
        subscribers=[subscriber("S1"), subscriber("S2")],
        services=SERVICES,
        usage_events=[usage(sub_id, "2026-01-01 10:00:00") for sub_id in ("S1", "S2")],
    )
    assert len({row.cluster for row in segment_subscribers(feeds).collect()}) == 1


def test_fraud_scores_flag_injected_anomalies_but_not_steady_gateway(make_feeds):
    rng = random.Random(6)
    start = datetime(2026, 1, 1)

    def make_event(sub_id, day, hour, cell="C0", megabytes=None):
        event_ts = start + timedelta(days=day, hours=hour, minutes=rng.randrange(60))
        return usage(
            sub_id, event_ts, cell_id=cell, traffic_mb=megabytes or rng.randint(20, 60)
        )

    sub_ids = [f"S{i}" for i in range(20)]
    events = [
        make_event(sub_id, day, rng.randint(8, 20))
        for sub_id in sub_ids
        for day in [*range(40)] * 2
    ]
    events += [
        make_event("gateway", day, hour) for day in range(40) for hour in range(24)
    ]
    events += [make_event("S1", 9, 12, megabytes=500_000)]
    events += [make_event("S2", 19, 3, megabytes=1) for _ in range(12)]
    events += [
        make_event("S3", 29, 9 + i // 2, f"C{i}", megabytes=1) for i in range(10)
    ]
    feeds = make_feeds(
        subscribers=[subscriber(sub_id) for sub_id in [*sub_ids, "gateway"]],
        services=SERVICES,
        cell_sites=[
            {"cell_id": f"C{n}", "country": "A", "region": f"R{n % 2}"}
            for n in range(10)
        ],
        usage_events=events,
    )
    alarms = (
        score_daily_anomalies(feeds)
        .where("suspicious")
        .orderBy("subscriber_id")
        .collect()
    )
    assert [(row.subscriber_id, row.date.day, row.main_signal) for row in alarms] == [
        ("S1", 10, "volume"),
        ("S2", 20, "timing"),
        ("S3", 30, "movement"),
    ]


def test_impossible_trips_require_distance_and_speed_and_alarms_are_evaluated_by_kind(
    make_feeds,
):
    # One degree of latitude is 111 km, or about 7.5 minutes at aircraft speed.
    latitudes = {"home": 50, "near": 50.4, "far": 51, "invalid": 91}
    trips = {
        "S1": ("far", 7),
        "S2": ("far", 8),
        "S3": ("near", 0),
        "S4": ("invalid", 1),
    }
    feeds = make_feeds(
        subscribers=[subscriber(sub_id) for sub_id in trips],
        services=SERVICES,
        cell_locations=[
            {"cell_id": cell, "latitude": lat, "longitude": 9}
            for cell, lat in latitudes.items()
        ],
        usage_events=[
            usage(sub_id, f"2026-03-08 02:0{minute}:00", cell_id=cell)
            for sub_id, trip in trips.items()
            for cell, minute in (("home", 0), trip)
        ],
        fraud_cases=[
            {"subscriber_id": "S1", "fraud_date": "2026-03-08", "kind": "cloned_card"}
        ]
        * 2,
    )
    assert count_impossible_trips(feeds).collect() == [("S1", date(2026, 3, 8), 1)]
    assert [
        row[:5] for row in evaluate_alarms(feeds).orderBy("confirmed").collect()
    ] == [
        (False, None, 3, 0, 3),
        (True, "cloned_card", 1, 0, 1),
    ]


def test_uplift_recovers_injected_effects_despite_trend_seasonality_and_targeting(
    make_feeds,
):
    sub_ids = [f"S{i}" for i in range(40)]
    discount_month = date(2025, 9, 1)
    heavy_users, events = sub_ids[30:], []
    for position, sub_id in enumerate(sub_ids):
        for month in (shift_months(date(2024, 1, 1), offset) for offset in range(36)):
            megabytes = (
                (10 + position) * (month.year - 2020) * (3 if month.month == 4 else 2)
            )
            megabytes *= 1.5 if month == date(2025, 4, 1) else 1
            megabytes *= (
                1.25 if month == discount_month and sub_id in heavy_users else 1
            )
            events.append(
                usage(
                    sub_id, f"{month} 10:00:00", traffic_mb=megabytes, revenue_amount=1
                )
            )
    feeds = make_feeds(
        subscribers=[
            subscriber(sub_id, deactivation_date="2025-10-15") for sub_id in sub_ids[:6]
        ]
        + [subscriber(sub_id) for sub_id in sub_ids[6:]],
        services=SERVICES,
        usage_events=events,
        billing=[
            {
                "subscriber_id": sub_id,
                "op_ts": discount_month,
                "amount": -5,
                "charge_type": "discount",
            }
            for sub_id in heavy_users
        ],
    )
    effects = {row[:2]: row.uplift_pct for row in estimate_uplift(feeds).collect()}
    injected_effects = {
        ("data_promotion", "data_mb"): 50,
        ("billing_discount", "data_mb"): 25,
    }
    injected_effects["billing_discount", "retained"] = 25
    assert len(effects) == 10 and effects == pytest.approx(
        dict.fromkeys(effects, 0) | injected_effects
    )


def test_holdout_separates_promotion_effect_from_concurrent_shock(make_feeds):
    def make_group(prefix, april_factor):
        sub_ids = [f"{prefix}{i}" for i in range(1, 9)]
        events = [
            usage(
                sub_id, f"2025-{month}-15 10:00:00", traffic_mb=int(sub_id[1]) * factor
            )
            for sub_id in sub_ids
            for month, factor in (("03", 10), ("04", april_factor))
        ]
        return list(map(subscriber, sub_ids)), events

    table_names = (
        "subscribers",
        "usage_events",
        "holdout_subscribers",
        "holdout_usage",
    )
    feeds = make_feeds(
        services=SERVICES,
        **dict(zip(table_names, (*make_group("S", 30), *make_group("H", 20)))),
    )
    effects = {
        row.metric: (row.uplift_pct, row.significant)
        for row in compare_with_holdout(feeds).collect()
    }
    assert effects["data_mb"] == (50, True) and effects["events"] == effects[
        "retained"
    ] == (0, False)


def test_detects_promotion_with_low_false_positive_rate_under_monthly_shocks(spark):
    rng = np.random.default_rng(4)
    promotion_month = date(2025, 4, 1)
    months = [shift_months(date(2024, 1, 1), offset) for offset in range(36)]

    def simulate(trial):
        shocks = rng.lognormal(0, 0.06, (36, 1, 4))
        shocks[months.index(promotion_month)] *= 1.6
        values = (shocks * rng.lognormal(3, 0.05, (36, 30, 4))).tolist()
        panel = [
            {
                "month_start": months[t],
                "segment": "Mass",
                "discounted": False,
                "retained": 1.0,
            }
            | dict(zip(USAGE_METRICS, values[t][unit]))
            | {
                f"{metric}_before": value
                for metric, value in zip(USAGE_METRICS, values[t - 1][unit])
            }
            for t in range(1, 36)
            for unit in range(30)
        ]
        outcomes_df = aggregate_outcomes(create_literal_df(spark, panel)).where(
            "metric <> 'retained'"
        )
        return outcomes_df.withColumn("metric", concat("metric", lit(str(trial))))

    effects = estimate_promotion_effects(
        union_all(map(simulate, range(8))), promotion_month
    ).collect()
    placebo_flags = [
        row.significant for row in effects if row.month_start.month not in (4, 5)
    ]
    assert all(row.significant for row in effects if row.month_start == promotion_month)
    assert 0.02 < np.mean(placebo_flags) < 0.08
