"""Merge an incoming batch with stored rows. Null keys never match, so stored rows with null keys are always kept."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinemart.operators.joins import join_lookup


def upsert_by_key(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    replaced: DataFrame | None = None,
) -> DataFrame:
    """Return all batch rows plus the stored rows whose key is not in ``replaced``, which defaults to the batch."""
    retained = join_lookup(
        stored,
        (batch if replaced is None else replaced).select(*key).distinct(),
        key,
        "left_anti",
    )
    return retained.unionByName(batch.select(*stored.columns)).select(*stored.columns)


def filter_new_records(
    batch: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in ``stored``.

    An anti join cannot broadcast its left side, so on its own it would shuffle the whole history.
    The history is therefore first filtered to the batch's keys, which Spark can broadcast.
    """
    existing_keys = join_lookup(
        stored.select(*key), batch.select(*key).distinct(), key, "left_semi"
    )
    return without_keys_of(batch, existing_keys, key)


def without_keys_of(
    batch: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Like ``filter_new_records``, with ``existing`` already filtered to the batch's keys. Reads the batch once."""
    return join_lookup(
        batch, existing.select(*key).distinct(), key, "left_anti"
    ).select(*batch.columns)


def keep_latest_delivery(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all rows with the latest ``delivered_at`` for each key, including duplicates."""
    latest = df.groupBy(*key).agg(F.max("delivered_at").alias("delivered_at"))
    return join_lookup(df, latest, [*key, "delivered_at"], "left_semi").select(
        *df.columns
    )
