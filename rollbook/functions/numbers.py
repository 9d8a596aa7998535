"""Parse and format manually entered spreadsheet numbers. Unparseable values become null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.sharing import once
from rollbook.functions.text import without

# Stricter than Spark's cast, which also accepts "6d", "0x1p3" and "inf".
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

_LONG_LIMIT = float(2**63)


def finite(value: Column) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return F.when(F.abs(value) < math.inf, value)


def parse_decimal(text: Column) -> Column:
    """Parse a strict decimal string, such as ``5``, ``-.5`` or ``1e2``, as a double."""
    return once(
        F.when(F.rlike(text, F.lit(rf"\A{DECIMAL_PATTERN}\z")), text).cast("double"),
        finite,
    )


def parse_number(stripped: Column | str) -> Column:
    """Parse a number such as ``2,561.00``, ignoring commas, spaces and percent signs."""
    return once(without(stripped, ",% "), parse_decimal)


def whole(value: Column) -> Column:
    """Cast a double to a long, truncating toward zero; null on overflow."""
    return F.when((value >= -_LONG_LIMIT) & (value < _LONG_LIMIT), value.cast("long"))


def round_exactly(value: Column, scale: int) -> Column:
    """Round a double's exact binary value, so that 2.675 rounds to 2.67.

    ``round`` and ``bround`` use the double's shortest decimal representation instead.
    """
    return without(F.format_number(finite(value), scale), ",").cast("double")


def divide_if_positive(numerator: Column, denominator: Column) -> Column:
    """Return the quotient if the denominator is positive, otherwise null."""
    return F.when(denominator > 0, numerator / denominator)


def total(value: Column | str) -> Column:
    """Sum an integer column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def shortest_text(value: Column) -> Column:
    """Format a double with the fewest digits that round-trip.

    Uses fixed-point notation (``8.0``, ``150.25``) from 0.0001 up to 10^16, and scientific (``1e-05``, ``1e+16``) beyond.
    """
    magnitude = F.abs(value)
    # Spark's string cast only uses fixed-point notation from 0.001 up to 10^7.
    can_use_cast = (magnitude == 0) | ((magnitude >= 1e-3) & (magnitude < 1e7))
    fixed_point = F.regexp_replace(
        value.cast("decimal(38,21)").cast("string"), r"(?<=\d)0+$", ""
    )
    candidates = [
        F.format_string(f"%.{precision}e", value) for precision in (14, 15, 16)
    ]
    scientific = F.coalesce(
        *(F.when(text.try_cast("double") == value, text) for text in candidates)
    )
    return (
        F.when(value.isNull() | can_use_cast, value.cast("string"))
        .when((magnitude >= 1e-4) & (magnitude < 1e16), fixed_point)
        .otherwise(F.regexp_replace(scientific, r"\.?0*e", "e"))
    )
