"""Join a large table to a series of small tables without reshuffling the large one."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinemart.session import cached, materialise, release_materialised
from dinemart.sources.layout import estimate_task_count

CACHED_ROWS_PER_TASK = 3_000_000
ROWS_PER_SHARE = 250_000


@contextmanager
def resident(
    rows: DataFrame, key: str, rows_per_share: int = ROWS_PER_SHARE
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Cache ``rows`` partitioned by ``key`` and yield a function that inner-joins a lookup to them.

    Only the lookup is shuffled, and it is never broadcast. Hot keys are salted, with their lookup rows replicated
    for each salt value. ``rows`` is read several times, and the joins must be evaluated inside the ``with`` block.
    """
    tasks = estimate_task_count(rows.sparkSession, rows.count(), CACHED_ROWS_PER_TASK)
    salt_counts = rows.groupBy(key).agg(
        F.ceil(F.count("*") / rows_per_share).cast("int").alias("_shares")
    )
    hot_keys = materialise(salt_counts.filter(F.col("_shares") > 1))
    has_hot_keys = not hot_keys.isEmpty()
    join_keys = [key, "_share"] if has_hot_keys else [key]
    salt_count = F.coalesce("_shares", F.lit(1))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        if has_hot_keys:
            df = (
                df.join(F.broadcast(hot_keys), key, "left")
                .withColumn("_share", salt)
                .drop("_shares")
            )
        return df.repartition(tasks, *join_keys)

    def join_cached(lookup: DataFrame) -> DataFrame:
        replicated = salt_and_repartition(
            lookup, F.explode(F.sequence(F.lit(0), salt_count - 1))
        )
        return cached_rows.join(replicated.hint("shuffle_hash"), join_keys).drop(
            "_share"
        )

    with cached(
        salt_and_repartition(rows, F.pmod(F.hash(*rows.columns), salt_count))
    ) as cached_rows:
        # Spark only knows a cache's partitioning once it is materialised.
        cached_rows.count()
        yield join_cached
    release_materialised(hot_keys)
