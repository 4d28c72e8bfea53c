"""Time-based and hash-based train/test splits for the models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

CUT_OFF = date(2020, 5, 1)
HOLDOUT_SHARE = 0.2


def is_before(cut_off: date) -> Column:
    """Return a predicate for visits in the training period, before ``cut_off``."""
    return F.col("visit_date") < F.lit(cut_off)


def is_in_holdout(id_column: str) -> Column:
    """Return a predicate for the 20% holdout. It hashes only the id, so the split is deterministic across runs."""
    return F.xxhash64(F.lit("holdout"), id_column) / 2.0**64 + 0.5 < HOLDOUT_SHARE
