"""Helpers for business codes, labels and locations. Strings are compared exactly, without trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

UNKNOWN = "UNKNOWN"


def is_non_empty(column: str) -> Column:
    """Return whether a string is neither null nor empty."""
    return expr(f"{column} IS NOT NULL AND {column} <> ''")


def or_unknown(label: str) -> Column:
    """Replace a null label with `UNKNOWN`. Empty strings are preserved."""
    return expr(f"coalesce({label}, '{UNKNOWN}')")


def clean_location_columns() -> dict[str, Column]:
    """Return country, region and city with empty strings as null. All are null if the country is missing."""
    return {
        name: expr(f"IF(country <> '' AND {name} <> '', {name}, NULL)")
        for name in ("country", "region", "city")
    }
