"""Helpers for building small test corpora and running reference SQL against them."""

import random
import string
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

import dialhouse.llm

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "source": "string",
        "lang": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
    "benchmark": {"item_id": "int64", "text": "string"},
}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """row row_key spans lines label score verdict digest hash size tokens template host path
    rule payload original partition ids rank length shard block first last item_key a.b""".split()


def write_corpus(data_dir, **tables):
    for name, rows in tables.items():
        schema, table_dir = pa.schema(SCHEMAS[name]), Path(data_dir) / f"{name}.parquet"
        records = [dict(zip(schema.names, row)) for row in rows]
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(records[part::3], schema),
                table_dir / f"{part}.parquet",
            )
    return str(data_dir)


def with_conflicting_columns(df):
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def generate_text(word_count, seed):
    """Generate a text of random lowercase words, nearly all distinct."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))
        for _ in range(word_count)
    )


def run_reference_sql(data_dir, name):
    """Run a packaged SQL file in DuckDB on the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            if (path := Path(data_dir) / f"{table}.parquet").exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
                )
        result = connection.execute(
            (Path(dialhouse.llm.__file__).parent / "sql" / f"{name}.sql").read_text()
        )
        return [column[0] for column in result.description], result.fetchall()
