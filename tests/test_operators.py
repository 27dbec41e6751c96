"""Test generic operators against brute-force references on data with hot keys, ties and nulls."""

import random
from datetime import datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from dialhouse.operators.integrity import with_defaults
from dialhouse.operators.keys import (
    latest_per_key,
    find_new_members,
    add_surrogate_keys,
    upsert,
)
from dialhouse.operators.lookup import (
    fits_broadcast,
    hot_keys,
    filter_matching_keys,
    lookup_join,
    flag_matching_keys,
    prefilter,
)
from dialhouse.operators.ordered import (
    asof_join,
    with_running_totals,
    top_n_per_group,
    with_previous_row,
)
from dialhouse.schema import TARIFFS, USAGE_EVENTS
from dialhouse.sources.scratch import materialize
from tests.support import (
    to_multiset,
    get_executed_plan,
    collect_multiset,
    collect_text_rows,
)

START_TIME = datetime(2024, 3, 10, 1, 58)


def make_skewed_df(spark):
    """Return a DataFrame where a third of the rows have key 7 and about a tenth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 7 = 0 THEN NULL ELSE id % 500 END"
    return spark.range(0, 12000, 1, 16).selectExpr("id", f"{key_expr} AS key")


def moments(rng, count):
    return [
        START_TIME
        + timedelta(seconds=rng.randrange(400), microseconds=rng.choice([0, 0, 1]))
        for _ in range(count)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(shuffling_spark, how):
    df = make_skewed_df(shuffling_spark)
    lookup_df = shuffling_spark.range(600).selectExpr(
        "int(id div 2) AS key", "id AS value"
    )
    assert collect_multiset(lookup_join(df, lookup_df, "key", how)) == collect_multiset(
        df.join(lookup_df, "key", how)
    )


def test_lookup_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.dialhouse.broadcastLimitBytes", "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = make_skewed_df(session)
    assert dict(hot_keys(df, ["key"]).collect()) == {7: 11, None: 4}
    joined_df = lookup_join(
        df, session.range(500).selectExpr("id AS key"), "key", "left"
    )
    rows = joined_df.select(spark_partition_id().alias("task"), "key").collect()
    assert len({row.task for row in rows if row.key == 7}) >= 4


@pytest.mark.parametrize(
    "limit", [-1, 20_000, 10**7], ids=["shuffled", "absent-keys", "broadcast"]
)
def test_key_matching_equals_semi_join_at_any_broadcast_limit(spark, limit):
    session = spark.newSession()
    session.conf.set("spark.dialhouse.broadcastLimitBytes", limit)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = make_skewed_df(session)
    lookup_df = session.range(10, 20_000).selectExpr("id div 2 AS key")
    expected = collect_multiset(df.join(lookup_df, "key", "left_semi"))
    matched_df = filter_matching_keys(df, lookup_df, "key")
    flagged_df = flag_matching_keys(df, lookup_df, "key", "known")
    assert (
        collect_multiset(matched_df)
        == collect_multiset(flagged_df.filter("known"), "key", "id")
        == expected
    )
    assert flagged_df.filter("known IS NULL").count() == df.count() - expected.total()
    assert ("Exchange hashpartitioning" in get_executed_plan(matched_df)) == (limit < 0)


def test_only_tables_of_a_known_small_size_are_broadcast(spark, shuffling_spark):
    assert fits_broadcast(materialize(spark.range(10), "small").distinct())
    assert not fits_broadcast(spark.range(10**9))
    assert not fits_broadcast(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), "id bigint")
    )
    assert not fits_broadcast(shuffling_spark.range(10))


def test_prefilter_prunes_history_even_when_batch_is_too_large_to_broadcast(
    spark, shuffling_spark
):
    assert prefilter(spark.range(10), spark.range(3), ["id"]).count() == 3
    filtered_df = prefilter(
        shuffling_spark.range(100_000), shuffling_spark.range(5000), ["id"]
    )
    assert (
        filtered_df.filter("id < 5000").count() == 5000 and filtered_df.count() < 5100
    )


def test_running_totals_carry_across_blocks(spark):
    rng = random.Random(2)
    rows = [
        (key, position, rng.randint(-5, 9))
        for key in "ab"
        for position in rng.sample(range(300), 80)
    ]
    df = spark.createDataFrame(rows, "key string, position int, value int")
    totals_df = with_running_totals(
        df, ["key"], expr("position div 16"), ["position"], {"so_far": "value"}
    )
    expected = []
    for key in "ab":
        sorted_rows = sorted(row for row in rows if row[0] == key)
        expected += [
            (*row, total)
            for row, total in zip(
                sorted_rows, accumulate(row[2] for row in sorted_rows)
            )
        ]
    assert collect_multiset(
        totals_df, "key", "position", "value", "so_far"
    ) == to_multiset(expected)


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        make_skewed_df(spark).filter("key = 7 OR key IS NULL"), ["key"], [desc("id")], 2
    )
    assert collect_multiset(top_df) == to_multiset(
        [(11997, 7, 1), (11994, 7, 2), (11998, None, 1), (11984, None, 2)]
    )
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_with_previous_row_crosses_time_block_boundaries(spark):
    rng = random.Random(3)
    max_gap = timedelta(seconds=5)
    rows = sorted(
        {(key, ts, rng.choice("xy")) for key in "ab" for ts in moments(rng, 120)}
    )
    df = spark.createDataFrame(rows, "key string, moment timestamp_ntz, value string")
    expected = [
        (
            *row,
            (
                prev[1:]
                if prev and prev[0] == row[0] and row[1] - prev[1] <= max_gap
                else None
            ),
        )
        for prev, row in zip([None, *rows], rows)
    ]
    assert collect_multiset(
        with_previous_row(df, "key", "moment", ["value"], max_gap.seconds)
    ) == to_multiset(expected)


@pytest.mark.parametrize("look_ahead", [False, True])
def test_asof_join_matches_nearest_row_within_tolerance(spark, look_ahead):
    rng = random.Random(4)
    tolerance = timedelta(seconds=5)
    left_rows = [
        (key, ts) for key in ("a", "a", "c", None) for ts in [None, *moments(rng, 150)]
    ]
    right_rows = [
        (key, ts, rng.random()) for key in "ab" for ts in set(moments(rng, 70))
    ]

    def find_nearest(key, ts):
        within_tolerance = [
            r[1:]
            for r in right_rows
            if ts and r[0] == key and abs(r[1] - ts) <= tolerance
        ]
        candidates = [
            match for match in within_tolerance if (match[0] > ts) == look_ahead
        ]
        return (min if look_ahead else max)(candidates, default=None)

    joined_df = asof_join(
        spark.createDataFrame(left_rows, "key string, moment timestamp_ntz"),
        spark.createDataFrame(
            right_rows, "key string, moment timestamp_ntz, value double"
        ),
        "key",
        "moment",
        tolerance.seconds,
        look_ahead,
    )
    assert collect_multiset(joined_df) == to_multiset(
        (*row, find_nearest(*row)) for row in left_rows
    )


def test_surrogate_keys_are_consecutive_and_independent_of_partitioning(spark):
    members_df = spark.range(20000).selectExpr("concat('S', id) AS code")
    keyed_rows = collect_multiset(add_surrogate_keys(members_df, "key", ["code"]))
    assert sorted(key for key, _ in keyed_rows) == list(range(1, 20001))
    assert (
        collect_multiset(add_surrogate_keys(members_df.repartition(3), "key", ["code"]))
        == keyed_rows
    )


def test_find_new_members_uses_null_safe_equality(spark):
    current_df = spark.createDataFrame(
        [(8, "A", None)], "key int, country string, city string"
    )
    incoming_df = spark.createDataFrame(
        [("A", None), ("A", "")], "country string, city string"
    )
    assert collect_text_rows(
        find_new_members(current_df, incoming_df, "key", ["country", "city"])
    ) == ["9,A,"]


def test_upsert_overwrites_with_null_and_preserves_keys_and_unmatched_rows(spark):
    current_df = spark.createDataFrame(
        [(1, "A", "old"), (5, "B", "kept")], "key int, code string, name string"
    )
    incoming_df = spark.createDataFrame(
        [("A", None), ("C", "new")], "code string, name string"
    )
    merged_df = upsert(current_df, incoming_df, "key", "code")
    assert collect_multiset(merged_df) == to_multiset(
        [(1, "A", None), (5, "B", "kept"), (6, "C", "new")]
    )
    assert collect_multiset(
        upsert(materialize(merged_df, "once"), incoming_df, "key", "code")
    ) == collect_multiset(merged_df)


def test_latest_per_key_ranks_null_lowest(spark):
    df = spark.createDataFrame(
        [("A", None, "z"), ("A", 1, "a"), ("B", None, "b")], ["k", "n", "v"]
    )
    assert collect_multiset(latest_per_key(df, ["k"], ["n"])) == to_multiset(
        [("A", 1, "a"), ("B", None, "b")]
    )


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    tariffs_df = spark.sql("SELECT 'T1' AS tariff_code, boolean(NULL) AS is_active")
    assert collect_text_rows(with_defaults(tariffs_df, TARIFFS)) == ["T1,NULL"]
    assert collect_text_rows(with_defaults(tariffs_df.drop("is_active"), TARIFFS)) == [
        "T1,True"
    ]
    assert collect_text_rows(with_defaults(spark.sql("SELECT 'U1'"), USAGE_EVENTS)) == [
        "U1,0,0.0000,0.0000,0.0000"
    ]
