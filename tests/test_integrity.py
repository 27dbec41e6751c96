"""Test duplicate detection for integer keys."""

from dialhouse.operators.frames import create_literal_df
from dialhouse.operators.integrity import find_tables_with_duplicate_keys
from tests.support import get_executed_plan

BOUNDARY_KEYS = [-(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 64, 2**33, 2**63 - 1]


def test_detects_duplicates_at_bitmap_word_boundaries_and_ignores_nulls(spark):
    extra_keys = {"unique": [None, None], **{str(key): [key] for key in BOUNDARY_KEYS}}
    tables = {
        name: create_literal_df(
            spark, [{"key": key} for key in BOUNDARY_KEYS + extra], key="int64"
        )
        for name, extra in extra_keys.items()
    }
    duplicates_df = find_tables_with_duplicate_keys(
        tables, dict.fromkeys(tables, "key")
    )
    assert sorted(int(name) for (name,) in duplicates_df.collect()) == BOUNDARY_KEYS


def test_keys_are_partially_aggregated_before_shuffle_without_sort(spark):
    facts_df = spark.range(10_000).selectExpr("id % 9999 AS key")
    plan = get_executed_plan(
        find_tables_with_duplicate_keys({"facts": facts_df}, {"facts": "key"})
    )
    assert "partial_bit_or" in plan and "Sort" not in plan
