"""Constraint checks for storage formats that do not enforce constraints, such as Parquet.

Each check takes a provider of tables by name, such as the feeds or a stored warehouse, and the table
definitions. All tables are checked in a single aggregation rather than one per table or constraint.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from dialhouse.functions.labels import is_non_empty
from dialhouse.operators.frames import union_all
from dialhouse.operators.lookup import lookup_join
from dialhouse.schema import Table
from dialhouse.sources.scratch import materialize


class TableProvider(Protocol):
    """An object that returns a DataFrame when indexed by table name."""

    def __getitem__(self, name: str) -> DataFrame: ...


def repeated_keys(
    tables: TableProvider, keys_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Find non-empty key values that occur in more than one row of their table.

    `keys_by_table` lists each table's columns that must be individually unique. Returns table_name,
    column_name, key_value and row_count.
    """
    return (
        union_all(
            unpivot_columns(tables[name], name, columns)
            for name, columns in keys_by_table.items()
        )
        .filter(is_non_empty("value"))
        .groupBy("table_name", "column_name", expr("value AS key_value"))
        .agg(expr("count(*) AS row_count"))
        .filter("row_count > 1")
    )


def find_tables_with_duplicate_keys(
    tables: TableProvider, key_by_table: Mapping[str, str]
) -> DataFrame:
    """Return the table_name of each table whose integer key column contains duplicates.

    The check is exact, but shuffles keys as bitmaps of 64 consecutive values per row. Unlike Spark's wider
    bitmaps, these 64-bit words are partially aggregated before the shuffle without sorting the keys.
    """
    key_values = union_all(
        unpivot_columns(tables[name], name, [key], "bigint")
        for name, key in key_by_table.items()
    )
    has_duplicates = "count(value) > bit_count(bit_or(1L << int(value & 63)))"
    by_word = key_values.groupBy("table_name", expr("value >> 6"))
    return (
        by_word.agg(expr(has_duplicates).alias("repeats"))
        .filter("repeats")
        .select("table_name")
        .distinct()
    )


def profile_duplicate_keys(
    tables: TableProvider, keys_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return `repeated_keys` with a distinct_rows count: 1 for exact duplicates, more for conflicting rows.

    Only the keys are shuffled to find duplicates. Full rows are compared only for the duplicated keys.
    """
    duplicate_keys = materialize(repeated_keys(tables, keys_by_table), "repeated-keys")

    def count_row_variants(name: str, column: str) -> DataFrame:
        key_values = duplicate_keys.filter(
            f"table_name = '{name}' AND column_name = '{column}'"
        ).select("key_value")
        df = tables[name].withColumn("key_value", col(column).cast("string"))
        return (
            lookup_join(df, key_values, "key_value")
            .groupBy(df.columns)
            .agg(expr("count(*) AS copies"))
            .selectExpr(
                f"'{name}' AS table_name",
                f"'{column}' AS column_name",
                "key_value",
                "copies",
            )
        )

    return (
        union_all(
            count_row_variants(name, column)
            for name, columns in keys_by_table.items()
            for column in columns
        )
        .groupBy("table_name", "column_name", "key_value")
        .agg(expr("sum(copies) AS row_count"), expr("count(*) AS distinct_rows"))
    )


def infer_foreign_keys(
    children: Iterable[Table], parents: Iterable[Table]
) -> dict[str, list[str]]:
    """Return each child table's columns that are named after a parent's key, excluding its own primary key."""
    parent_keys = {parent.key for parent in parents}
    foreign_keys = {
        child.name: [column for column in child.columns[1:] if column in parent_keys]
        for child in children
    }
    return {name: columns for name, columns in foreign_keys.items() if columns}


def find_orphan_keys(
    tables: TableProvider, children: Sequence[Table], parents: Sequence[Table]
) -> DataFrame:
    """Find foreign key values with no parent row. Nulls are allowed; empty strings are always orphans.

    Foreign keys come from `infer_foreign_keys`. Returns table_name, column_name, code and row_count.
    Values are aggregated before the join, so a hot key reaches it as a single row.
    """
    key_type = (
        "string"
        if any(parent.fields[0].type == "string" for parent in parents)
        else "bigint"
    )
    child_keys = union_all(
        unpivot_columns(tables[name], name, columns, key_type)
        for name, columns in infer_foreign_keys(children, parents).items()
    )
    parent_keys = union_all(
        unpivot_columns(tables[p.name], p.name, [p.key], key_type) for p in parents
    )
    parent_keys = (
        parent_keys.filter("string(value) <> ''")
        .select("column_name", "value")
        .distinct()
    )
    return (
        child_keys.filter("value IS NOT NULL")
        .groupBy("table_name", "column_name", "value")
        .agg(expr("count(*) AS row_count"))
        .join(parent_keys, ["column_name", "value"], "left_anti")
        .selectExpr("table_name", "column_name", "string(value) AS code", "row_count")
    )


def count_nulls(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Count nulls per column, returning table_name, column_name, checked_rows and null_rows."""
    metrics = {
        column: {"checked_rows": "count(*)", "null_rows": f"count_if({column} IS NULL)"}
        for column in columns
    }
    return aggregate_column_metrics(df, table_name, metrics)


def build_length_metrics(table: Table) -> dict[str, dict[str, str]]:
    """Build the violation count and maximum length metrics of each text column for `aggregate_column_metrics`."""
    return {
        field.name: {
            "violations": f"count_if(length({field.name}) > {field.max_length})",
            "max_length": f"max(length({field.name}))",
        }
        for field in table.fields
        if field.max_length
    }


def count_constraint_violations(
    tables: TableProvider, table_definitions: Iterable[Table]
) -> DataFrame:
    """Count nulls in required columns (rule 'not_null') and strings that are too long (rule 'max_length').

    Returns rule, table_name, column_name and violations, for violated rules only.
    """

    def evaluate_rules(table: Table) -> DataFrame:
        rules = [
            ("not_null", f.name, f"{f.name} IS NULL")
            for f in table.fields
            if f.required
        ]
        rules += [
            ("max_length", f.name, f"length({f.name}) > {f.max_length}")
            for f in table.fields
            if f.max_length
        ]
        rule_structs = ", ".join(
            f"('{rule}', '{column}', {is_violated})"
            for rule, column, is_violated in rules
        )
        return (
            tables[table.name]
            .filter(" OR ".join(is_violated for _, _, is_violated in rules))
            .selectExpr(
                f"'{table.name}' AS table_name",
                f"inline(array({rule_structs})) AS (rule, column_name, broken)",
            )
        )

    return (
        union_all(evaluate_rules(table) for table in table_definitions)
        .filter("broken")
        .groupBy("rule", "table_name", "column_name")
        .agg(expr("count(*) AS violations"))
    )


def with_defaults(df: DataFrame, table: Table) -> DataFrame:
    """Add missing columns that have a declared default. Nulls in existing columns are preserved."""
    return df.withColumns(
        {
            field.name: lit(field.default).cast(field.type)
            for field in table.fields
            if field.default is not None and field.name not in df.columns
        }
    )


def aggregate_column_metrics(
    df: DataFrame, table_name: str, metrics: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Aggregate a table in one pass into one row per column, even if the table is empty.

    `metrics` maps each column to its output names and SQL aggregates. All columns must use the same names.
    """
    metric_structs = ", ".join(
        f"struct('{column}' AS column_name, "
        + ", ".join(f"{aggregate} AS {name}" for name, aggregate in aggregates.items())
        + ")"
        for column, aggregates in metrics.items()
    )
    summary = df.selectExpr(f"array({metric_structs}) AS per_column")
    return summary.selectExpr(f"'{table_name}' AS table_name", "inline(per_column)")


def unpivot_columns(
    df: DataFrame, table_name: str, columns: Sequence[str], value_type: str = "string"
) -> DataFrame:
    """Unpivot columns into table_name, column_name and value, casting each value to `value_type`."""
    structs = ", ".join(
        f"struct('{name}' AS column_name, {value_type}({name}) AS value)"
        for name in columns
    )
    return df.selectExpr(f"'{table_name}' AS table_name", f"inline(array({structs}))")
