"""Format validation and type casting for fields in the CSV feeds."""

from __future__ import annotations

from dialhouse.schema import AMOUNT, TIMESTAMP_NTZ

# A field is either fully quoted with inner quotes doubled, or contains no quotes or commas.
# Possessive quantifiers keep matching linear in the length of the record.
FIELD_PATTERN = '(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_INTEGER_PATTERN = "[+-]?[0-9]+"

# Required format for each type. Spark's casts alone would also accept padding, exponents, a bare
# year and trailing characters, so they are only relied on for range checks and decimal rounding.
_PATTERNS_BY_TYPE = {
    "boolean": "(?i:true|false|t|f)",
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    AMOUNT: f"{_INTEGER_PATTERN}(?:[.][0-9]+)?",
    "date": _DATE_PATTERN,
    TIMESTAMP_NTZ: f"{_DATE_PATTERN} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}


def has_valid_quoting_sql(record_expr: str) -> str:
    """Return a SQL predicate that checks a record consists only of well-formed, comma-separated fields."""
    return rf"""(NOT contains({record_expr}, '"') OR {record_expr} RLIKE r'\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z')"""


def typed_value_sql(text_expr: str, data_type: str) -> str:
    """Return a SQL expression that casts a field's text to `data_type`, yielding null if it is invalid."""
    if data_type == "string":
        return text_expr
    is_well_formed = rf"{text_expr} RLIKE r'\A{_PATTERNS_BY_TYPE[data_type]}\z'"
    return f"IF({is_well_formed}, try_cast({text_expr} AS {data_type}), NULL)"
