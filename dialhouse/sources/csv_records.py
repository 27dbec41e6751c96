"""Parse and validate raw CSV records, stored one per row with the unparsed text in `raw_text`.

Spark's CSV reader silently repairs malformed quoting and can't identify the invalid field, so
records are split and cast here with column expressions that report each error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dialhouse.schema import FEED_RECORDS, FEEDS, Table
from dialhouse.sources.csv_values import (
    FIELD_PATTERN,
    typed_value_sql,
    has_valid_quoting_sql,
)

# Array of raw fields, including any quotes, or null if the record's quoting is malformed.
_RAW_FIELDS_SQL = f"""
    CASE WHEN NOT contains(raw_text, '"') THEN split(raw_text, ',')
         WHEN {has_valid_quoting_sql("raw_text")} THEN regexp_extract_all(raw_text || ',', r'({FIELD_PATTERN}),', 1) END"""
_IS_NOT_HEADER = "record_no <> 1"
_MAX_FIELD_COUNT = max(len(feed.fields) for feed in FEEDS.values())


def parse_records(records: DataFrame, feed: Table) -> DataFrame:
    """Parse one feed's records into typed columns, skipping each file's header.

    Adds the feed's columns, plus `reason` and `column_name` as described in `validate_records`.
    The feed's columns are only valid where `reason` is null.
    """
    feed_df = records.filter(col("feed") == feed.name).filter(_IS_NOT_HEADER)
    return parse_text(feed_df, feed, FEED_RECORDS.columns)


def parse_text(
    df: DataFrame, feed: Table, keep_columns: Sequence[str], check_lengths: bool = True
) -> DataFrame:
    """Parse the `raw_text` column of any DataFrame as in `parse_records`, retaining `keep_columns`."""
    value_columns = [f"value_{position}" for position in range(len(feed.fields))]
    typed_df = _split_fields(df).selectExpr(
        "*", *map("{} AS {}".format, _typed_value_exprs(feed), value_columns)
    )
    value_exprs = [
        f"{name} AS {column}" for name, column in zip(value_columns, feed.columns)
    ]
    return _select_with_error_columns(
        typed_df,
        keep_columns,
        value_exprs,
        _first_error_sql(feed, value_columns, check_lengths),
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Validate the records of all feeds in one pass, skipping each file's header.

    Adds a `reason` column, which is null for valid records. Record-level errors are 'unknown_feed',
    'bad_quoting' and 'field_count'. Otherwise, the first invalid field is reported as 'too_long' or
    'bad_value', with its name in `column_name`.
    """
    feed_branches = " ".join(
        f"WHEN '{name}' THEN {_first_error_sql(feed, _typed_value_exprs(feed))}"
        for name, feed in FEEDS.items()
    )
    error_sql = (
        f"CASE feed {feed_branches} ELSE {_error_struct_sql('unknown_feed')} END"
    )
    return _select_with_error_columns(
        _split_fields(records.filter(_IS_NOT_HEADER)),
        FEED_RECORDS.columns,
        [],
        error_sql,
    )


def filter_valid_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NULL").drop("reason", "column_name")


def invalid_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NOT NULL")


def _split_fields(records: DataFrame) -> DataFrame:
    """Add the raw `fields` array and the unquoted text_0, text_1, etc. Empty unquoted fields become null."""

    def unquote_sql(field: str) -> str:
        unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
        return f"""CASE WHEN startswith({field}, '"') THEN {unquoted} WHEN {field} <> '' THEN {field} END"""

    text_exprs = (
        f"{unquote_sql(f'get(fields, {position})')} AS text_{position}"
        for position in range(_MAX_FIELD_COUNT)
    )
    return records.selectExpr("*", f"{_RAW_FIELDS_SQL} AS fields").selectExpr(
        "*", *text_exprs
    )


def _typed_value_exprs(feed: Table) -> list[str]:
    return [
        typed_value_sql(f"text_{position}", field.type)
        for position, field in enumerate(feed.fields)
    ]


def _select_with_error_columns(
    df: DataFrame, keep_columns: Sequence[str], value_exprs: list[str], error_sql: str
) -> DataFrame:
    # Explode a single-element array so the result is evaluated once. With a plain projection, the
    # optimizer would inline the parsing expressions into every downstream filter and re-evaluate them.
    result_expr = (
        f"inline(array(struct({', '.join([*value_exprs, f'{error_sql} AS fault'])})))"
    )
    return (
        df.selectExpr(*keep_columns, result_expr).select("*", "fault.*").drop("fault")
    )


def _first_error_sql(
    feed: Table, value_exprs: list[str], check_lengths: bool = True
) -> str:
    rules = [
        ("fields IS NULL", _error_struct_sql("bad_quoting")),
        (f"size(fields) <> {len(feed.fields)}", _error_struct_sql("field_count")),
    ]
    for position, (field, value_expr) in enumerate(zip(feed.fields, value_exprs)):
        text_column = f"text_{position}"
        if field.type != "string":
            rules.append(
                (
                    f"{text_column} IS NOT NULL AND {value_expr} IS NULL",
                    _error_struct_sql("bad_value", field.name),
                )
            )
        elif check_lengths:
            rules.append(
                (
                    f"length({text_column}) > {field.max_length}",
                    _error_struct_sql("too_long", field.name),
                )
            )
    branches = " ".join(
        f"WHEN {condition} THEN {error_sql}" for condition, error_sql in rules
    )
    return f"CASE {branches} ELSE {_error_struct_sql(None)} END"


def _error_struct_sql(reason: str | None, column: str | None = None) -> str:
    reason, column = (
        f"'{text}'" if text else "string(NULL)" for text in (reason, column)
    )
    return f"named_struct('reason', {reason}, 'column_name', {column})"
