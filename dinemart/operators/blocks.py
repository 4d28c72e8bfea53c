"""Partition user-place links into blocks by user, so that per-user aggregations need no shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinemart.operators.resident import CACHED_ROWS_PER_TASK
from dinemart.session import cached
from dinemart.sources.layout import estimate_task_count

_BLOCK = "_block"


@dataclass(frozen=True)
class _BlockLayout:
    """A mapping from user hash buckets to blocks.

    ``widths`` holds the number of blocks per bucket: one, unless users with many links skew the bucket.
    """

    widths: list[int]

    @property
    def blocks(self) -> int:
        return sum(self.widths)

    @property
    def splits_users(self) -> bool:
        return self.blocks > len(self.widths)

    def block_of_link(self) -> Column:
        first_block, num_blocks = self._span()
        return first_block + F.pmod(F.xxhash64("user_id", "place_id"), num_blocks).cast(
            "int"
        )

    def blocks_of_user(self) -> Column:
        first_block, num_blocks = self._span()
        return F.sequence(first_block, first_block + num_blocks - 1)

    def dealt(self, df: DataFrame, block_id: Column) -> DataFrame:
        # Unlike hash partitioning, partitioning by id avoids a reshuffle when joining on the block plus another key.
        return df.withColumn(_BLOCK, block_id).repartitionById(self.blocks, _BLOCK)

    def _span(self) -> tuple[Column, Column]:
        bucket = _user_bucket(len(self.widths))
        if not self.splits_users:
            return bucket, F.lit(1)
        return F.get(F.lit([0, *accumulate(self.widths)]), bucket), F.get(
            F.lit(self.widths), bucket
        )


@dataclass(frozen=True)
class UserBlocks:
    """The cached ``links``, and a routing table, ``routes``, listing the blocks that contain each place's links."""

    links: DataFrame
    routes: DataFrame
    layout: _BlockLayout

    @property
    def per_user(self) -> list[str]:
        """The grouping columns for aggregating joined links by user. This shuffles only if users span blocks."""
        return ["user_id"] if self.layout.splits_users else ["user_id", _BLOCK]

    def joined(
        self, *, users: DataFrame | None = None, places: DataFrame | None = None
    ) -> DataFrame:
        """Inner-join the links to ``users`` on ``user_id``, ``places`` on ``place_id``, or both. Neither is broadcast.

        Each place row is sent once to each block that needs it. Users grouped by ``per_user`` stay in their blocks.
        """
        df = self.links
        if users is not None:
            if _BLOCK not in users.columns:
                users = self.layout.dealt(
                    users, F.explode(self.layout.blocks_of_user())
                )
            df = df.join(users.hint("shuffle_hash"), [_BLOCK, "user_id"])
        if places is not None:
            places = places.repartition(self.layout.blocks, "place_id")
            routed = self.routes.join(places.hint("shuffle_hash"), "place_id")
            df = df.join(
                self.layout.dealt(routed, F.explode(_BLOCK)).hint("shuffle_hash"),
                [_BLOCK, "place_id"],
            )
        return df


@contextmanager
def user_blocks(
    links: DataFrame, links_per_block: int = CACHED_ROWS_PER_TASK
) -> Iterator[UserBlocks]:
    """Shuffle ``links`` once and cache them on the executors. Joins must be computed within the ``with`` block.

    ``links`` must be unique on ``user_id`` and ``place_id``, with no nulls in either. It is read several times.
    """
    num_buckets = estimate_task_count(
        links.sparkSession, links.count(), links_per_block
    )
    bucket_sizes = dict(links.groupBy(_user_bucket(num_buckets)).count().collect())
    layout = _BlockLayout(
        [
            max(bucket_sizes.get(bucket, 0) // links_per_block, 1)
            for bucket in range(num_buckets)
        ]
    )
    # Keeping each user's links contiguous reduces CPU cache misses in per-user joins and aggregations.
    with cached(
        layout.dealt(links, layout.block_of_link()).sortWithinPartitions(
            "user_id", _BLOCK
        )
    ) as cached_links:
        # Spark only knows a cached DataFrame's partitioning once it is materialised.
        cached_links.count()
        place_blocks = (
            cached_links.select("place_id", _BLOCK)
            .distinct()
            .repartition(layout.blocks, "place_id")
        )
        with cached(
            place_blocks.groupBy("place_id").agg(F.collect_list(_BLOCK).alias(_BLOCK))
        ) as routes:
            routes.count()
            yield UserBlocks(cached_links, routes, layout)


def _user_bucket(num_buckets: int) -> Column:
    return F.pmod(F.hash("user_id"), F.lit(num_buckets))
