"""Validation, rounding and formatting of amounts, which are doubles and may be NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAPH_DECIMALS = 6
CENTS_RANGE = (0.01, 1e12)


def is_finite(amount: Column) -> Column:
    """Check that the amount is neither infinite nor NaN. Spark orders NaN above infinity."""
    return (amount > -math.inf) & (amount < math.inf)


def is_positive(amount: Column) -> Column:
    """Check that the amount is finite and greater than zero."""
    return (amount > 0) & (amount < math.inf)


def positive_or_zero(amount: Column) -> Column:
    """Return the amount if it is finite and positive, otherwise 0."""
    return F.when(is_positive(amount), amount).otherwise(0.0)


def cents(amount: Column) -> Column:
    """Convert to integer cents, rounding the decimal representation half up so that 1.005 gives 101.

    Nearly all amounts are already whole cents and skip the expensive decimal conversion.
    """
    rounded_cents = F.rint(amount * 100)
    is_exact = (F.abs(amount) <= CENTS_RANGE[1]) & (rounded_cents / 100 == amount)
    return F.when(is_exact, rounded_cents.cast("long")).otherwise(
        (amount.try_cast("decimal(15,2)") * 100).cast("long")
    )


def graph_amount(amount: Column) -> Column:
    """Round to the graph's six decimal places, with ties away from zero, and normalise negative zero.

    Nearly all amounts already fit this scale and skip the expensive decimal rounding.
    """
    scale = 10.0**GRAPH_DECIMALS
    is_rounded = (F.abs(amount) < 1e9) & (F.rint(amount * scale) / scale == amount)
    return F.when(is_rounded, amount + 0.0).otherwise(F.round(amount, GRAPH_DECIMALS))


def shortest_text(amount: Column) -> Column:
    """Format a double as its shortest round-trip string: 10.5, 20.0, 4.0E-4, 1.25E7, NaN.

    Before Java 19 a cast can produce extra digits, such as 1.9999999999999998E23 for 2.0E23, so
    long strings in scientific notation are retried with 15, 16 and 17 significant digits.
    """
    cast_text = amount.cast("string")
    candidates = [
        F.format_string(f"%.{decimals}e", amount) for decimals in (14, 15, 16)
    ]
    shortest = F.coalesce(
        _format_large_integer(amount),
        _first_round_trip_string(candidates, amount),
        cast_text,
    )
    normalized = F.regexp_replace(shortest, r"(\.\d+?)0*e\+?(-?)0*", "$1E$2")
    return F.when(
        (F.length(cast_text) > 18) & cast_text.contains("E"), normalized
    ).otherwise(cast_text)


def _first_round_trip_string(candidates: list[Column], amount: Column) -> Column:
    return F.get(
        F.filter(F.array(*candidates), lambda text: text.cast("double") == amount), 0
    )


def _format_large_integer(amount: Column) -> Column:
    """Format doubles from 2**53 to 2**63 by rounding the exact integer, since Java's digits are already rounded."""
    exact = F.when(
        F.abs(amount) >= 2.0**53, amount.try_cast("long").cast("decimal(20,0)")
    )
    digits = _first_round_trip_string(
        [F.bround(exact, -places).cast("string") for places in (4, 3, 2, 1, 0)], amount
    )
    exponent = F.length(F.replace(digits, F.lit("-"))) - 1
    return F.concat(
        F.regexp_replace(digits, r"\A-?\d", "$0."), F.lit("e"), exponent.cast("string")
    )


def fixed_text(amount: Column) -> Column:
    """Format a finite amount as fixed-point with six decimals, rounding ties away from zero. Preserves signed zero."""
    from_shortest = (
        shortest_text(amount).try_cast(f"decimal(38,{GRAPH_DECIMALS})").cast("string")
    )
    formatted = F.format_string(f"%.{GRAPH_DECIMALS}f", amount)
    return F.coalesce(F.when(F.abs(amount) >= 1e15, from_shortest), formatted)
