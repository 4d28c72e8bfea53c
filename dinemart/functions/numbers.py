"""Numeric parsing of feed text, and calculations on sales amounts and ratings.

Malformed input becomes null and never fails a job, whether or not the session is in ANSI mode.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE_NUMBER = r"\A *[+-]?\d+(?:\.\d+)? *\z"
_DECIMAL_NUMBER = r"\A *[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"

# Above this amount, a double loses cent precision.
_MAX_EXACT_AMOUNT = 2**53 / 100

LOWEST_RATING, HIGHEST_RATING = 1, 5


def parse_whole(text: Column, data_type: str = "int") -> Column:
    """Parse an integer with optional sign and surrounding spaces. Truncate fractions; return null on overflow."""
    return F.when(
        text.rlike(_WHOLE_NUMBER),
        F.substring_index(F.trim(text), ".", 1).try_cast(data_type),
    )


def parse_decimal(text: Column, data_type: str = "double") -> Column:
    """Parse a number with optional sign, decimal point, exponent and surrounding spaces. Return null on overflow."""
    return F.when(text.rlike(_DECIMAL_NUMBER), finite_or_null(text.try_cast(data_type)))


def parse_place_id(text: Column) -> Column:
    """Parse a place id as a bigint, since ids may need 64 bits."""
    return parse_whole(text, "bigint")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < math.inf, number)


def round_to_cents(amount: Column) -> Column:
    """Round a monetary amount to two decimal places."""
    return F.round(amount, 2)


def valid_sales_amount() -> Column:
    """Return ``sales_amount`` if it is finite, otherwise null."""
    return finite_or_null(F.col("sales_amount"))


def sum_money(amount: Column | str) -> Column:
    """Sum a group's amounts, which must be finite. Return null if there are none.

    A plain sum of billions of doubles accumulates cents of rounding error that varies between runs.
    Whole cents sum exactly in any order, so they are summed separately from the remainders.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    cents = F.when(F.abs(amount) < _MAX_EXACT_AMOUNT, F.rint(amount * 100)).otherwise(
        0.0
    )
    return F.sum(cents) / 100 + F.sum(amount - cents / 100)


def total_sales() -> Column:
    """Sum a group's valid sales amounts and round to cents. Return null if there are none."""
    return round_to_cents(sum_money(valid_sales_amount()))


def coalesce_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def valid_rating(column: str) -> Column:
    """Return the rating if it is within the valid range, otherwise null."""
    return F.when(F.col(column).between(LOWEST_RATING, HIGHEST_RATING), F.col(column))
