"""Exact decimal sums, ratios and percentages. Rounding is always half away from zero (HALF_UP)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

TOTAL_DECIMAL_TYPE = "decimal(28,4)"

# Counters below this limit can be multiplied by 20,000 without overflowing 64 bits.
_INTEGER_DIVISION_LIMIT = 10**14


def total(amount: str, where: str | None = None) -> Column:
    """Sum an amount, optionally filtered by `where`. Returns 0 if there are no non-null values."""
    value_sql = f"IF({where}, {amount}, NULL)" if where else amount
    return expr(f"CAST(coalesce(sum({value_sql}), 0) AS {TOTAL_DECIMAL_TYPE})")


def sum_counts(count: str, where: str | None = None) -> Column:
    """Like `total`, but for integers."""
    value_sql = f"IF({where}, {count}, NULL)" if where else count
    return expr(f"coalesce(sum({value_sql}), 0L)")


def ratio(
    numerator: str, denominator: str, places: int = 4, precision: int = 28
) -> Column:
    """Return the quotient rounded once to `places` decimals (at most five), or null for a zero denominator."""
    return expr(ratio_sql(numerator, denominator, places, precision))


def percentage(
    numerator: str, denominator: str, places: int = 4, precision: int = 28
) -> Column:
    """Return 100 * numerator / denominator rounded once, or null unless `denominator` is positive."""
    quotient = ratio_sql(f"100BD * ({numerator})", denominator, places, precision)
    return expr(f"IF(({denominator}) > 0, {quotient}, NULL)")


def counter_percentage(part: str, whole: str) -> Column:
    """Compute `percentage` of two 64-bit counters to two decimal places, fast enough to run per event.

    Uses integer division, falling back to decimal division for counters large enough to overflow.
    """
    basis_points = (
        f"({part} * 20000 + IF({part} < 0, -{whole}, {whole})) div (2 * {whole})"
    )
    return expr(f"""CASE WHEN {whole} <= 0 THEN NULL
                 WHEN {whole} < {_INTEGER_DIVISION_LIMIT} AND {part} < {_INTEGER_DIVISION_LIMIT}
                      AND {part} > -{_INTEGER_DIVISION_LIMIT} THEN {basis_points} * 0.01
                 ELSE {ratio_sql(f"100BD * {part}", whole, 2, 23)} END""")


def divide_amount(amount: str, divisor: int) -> Column:
    """Compute `ratio` to four decimal places for a positive, even constant divisor, fast enough to run per event.

    Rounding ties only occur when the amount is a multiple of 0.0001, so it is safe to truncate further
    digits and use integer division. Falls back to decimal division if the scaled amount overflows.
    """
    if divisor <= 0 or divisor % 2:
        raise ValueError(f"The divisor must be even and positive, unlike {divisor}")
    scaled_quotient = f"try_cast(({amount}) * 10000 AS bigint) div {divisor // 2}"
    decimal_fallback = ratio_sql(amount, f"{divisor}BD", 4, 28)
    return expr(
        f"coalesce(round(({scaled_quotient}) * 0.00005, 4), {decimal_fallback})"
    )


def ratio_sql(numerator: str, denominator: str, places: int, precision: int) -> str:
    """Return `ratio` as a SQL expression string."""
    # Avoid double rounding: Spark's decimal division can round a value just short of a tie onto it.
    # Subtracting the remainder first gives an exact quotient with at most `places` + 1 decimals.
    divisor = f"nullif({denominator}, 0)"
    remainder = f"({numerator}) % ({divisor} * {Decimal(1).scaleb(-places - 1):f})"
    quotient = f"(({numerator}) - {remainder}) / {divisor}"
    return f"CAST(round({quotient}, {places}) AS decimal({precision},{places}))"
