"""Normalisation of free-text answers and list elements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dinemart.schemas import UNKNOWN

_ANSWER_SEPARATORS = "- \t\n\v\f\r"


def clean_answer(text: Column) -> Column:
    """Replace each ``?`` with ``unknown``, replace hyphens and ASCII whitespace with ``_``, and lowercase."""
    placeholders_replaced = F.replace(text, F.lit("?"), F.lit(UNKNOWN))
    return F.lower(
        F.translate(
            placeholders_replaced, _ANSWER_SEPARATORS, "_" * len(_ANSWER_SEPARATORS)
        )
    )


def clean_list_value(text: Column) -> Column:
    """Replace hyphens with ``_`` and lowercase. Unlike ``clean_answer``, this preserves spaces and ``?``."""
    return F.lower(F.replace(text, F.lit("-"), F.lit("_")))


def is_known(column: str) -> Column:
    """Return a filter predicate that excludes null and ``unknown`` values."""
    return F.col(column) != UNKNOWN


def single_distinct_value(value: Column) -> Column:
    """Return the group's only distinct non-null value, or null if it has none or several."""
    return F.when(F.min(value) == F.max(value), F.min(value))
