"""Helpers for building input tables and comparing results."""

import inspect
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from dialhouse.plain_sql import load_sql
from dialhouse.schema import AMOUNT, INPUT_TABLES, TIMESTAMP_NTZ

# Maps each schema type to its Arrow type and a converter for test values given as strings or numbers.
_TYPES = {
    "string": (pa.string(), str),
    "boolean": (pa.bool_(), bool),
    "int": (pa.int32(), int),
    "bigint": (pa.int64(), int),
    "date": (pa.date32(), lambda value: date.fromisoformat(str(value))),
    TIMESTAMP_NTZ: (
        pa.timestamp("us"),
        lambda value: datetime.fromisoformat(str(value)),
    ),
    AMOUNT: (pa.decimal128(18, 4), lambda value: Decimal(str(value))),
}


def write_table(path, table_name, rows):
    columns = {}
    for field in INPUT_TABLES[table_name].fields:
        arrow_type, convert = _TYPES[field.type]
        values = (row.get(field.name) for row in rows)
        columns[field.name] = pa.array(
            [None if v is None else convert(v) for v in values], arrow_type
        )
    pq.write_table(pa.table(columns), path)


def write_tables(data_dir, **tables):
    """Write all input tables to a directory, splitting each into two files so it has multiple partitions."""
    for name in INPUT_TABLES:
        rows = tables.get(name, [])
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        for part in range(2):
            write_table(table_dir / f"part-{part}.parquet", name, rows[part::2])
    return str(data_dir)


def run_sql(data_dir, statement):
    """Run a DuckDB statement over the input tables in a directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def read_reference_sql(function, name=None):
    """Load the reference SQL from the sql directory next to the function's module."""
    return load_sql(
        Path(inspect.getfile(function)).parent
        / "sql"
        / f"{name or function.__name__}.sql"
    )


def to_multiset(rows):
    """Convert rows to a multiset of tuples, rounding floats to nine decimal places."""
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def collect_multiset(df, *columns):
    """Collect a DataFrame, or only the given columns, as a multiset of tuples."""
    return to_multiset((df.select(*columns) if columns else df).collect())


def collect_text_rows(df, *columns):
    """Collect a DataFrame, or only the given columns, as comma-separated strings in row order."""
    rows = (df.select(*columns) if columns else df).collect()
    return [
        ",".join("NULL" if value is None else str(value) for value in row)
        for row in rows
    ]


def assert_matches_sql(table, data_dir, statement):
    """Assert that an Arrow table matches a SQL statement's result. The SQL may omit only a surrogate key."""
    columns, expected = run_sql(data_dir, statement)
    if table.column_names != columns:
        (surrogate_key,) = set(table.column_names) - set(columns)
        other_columns = [name for name in table.column_names if name != surrogate_key]
        key_values = table[surrogate_key].to_pylist()
        assert surrogate_key.endswith("_key") and other_columns == columns, (
            table.column_names,
            columns,
        )
        assert len(set(key_values)) == len(key_values) and all(
            value > 0 for value in key_values
        ), f"bad {surrogate_key}"
    actual = to_multiset(zip(*(table[name].to_pylist() for name in columns)))
    expected = to_multiset(expected)
    assert (
        actual == expected
    ), f"extra {list(actual - expected)[:3]}, missing {list(expected - actual)[:3]}"


def run_queries_concurrently(spark, queries, data_dir):
    """Run queries concurrently, since each mostly waits on small Spark jobs. Return a dict of query to future."""
    with ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(lambda q: q(spark, data_dir).toArrow(), query)
            for query in queries
        }


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_scan_metrics(df, table_name):
    """Execute a DataFrame and return the metrics for each file scan of the given table."""
    df.collect()
    scan_metrics = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        elif node_type == "FileSourceScanExec" and f"/{table_name}/" in str(
            node.relation().location().rootPaths()
        ):
            scan_metrics.append(
                {
                    name: node.metrics().apply(name).value()
                    for name in ("numFiles", "numOutputRows")
                }
            )
        nodes += map(node.children().apply, range(node.children().size()))
    return scan_metrics


def subscriber(code, **values):
    return {
        "subscriber_id": code,
        "msisdn": "000",
        "activation_date": "2023-01-01",
        **values,
    }


def usage(code, moment, **values):
    return {"subscriber_id": code, "event_ts": moment, "service_code": "DATA", **values}


def records(feed, delivered_on, *lines, first_id=1):
    """Build the feed_records rows for one delivered file containing a header and the given lines."""
    return [
        {
            "record_id": first_id + position,
            "feed": feed,
            "file_name": f"{feed}_{delivered_on}.csv",
            "delivered_on": delivered_on,
            "record_no": position + 1,
            "raw_text": line,
        }
        for position, line in enumerate(["header", *lines])
    ]


SERVICES = [
    {"service_code": code, "service_name": code} for code in ("VOICE", "SMS", "DATA")
]
