"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def document_key() -> Column:
    """Return a composite key of ``doc_id`` and a text hash. It works as a join key even when the id is null."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def is_held_out(num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the holdout fold, one of ``num_folds``. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == 0,
        F.lit(True),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than per element inside an array function."""
    return F.transform(F.array(value), lambda x: body(x))[0]
