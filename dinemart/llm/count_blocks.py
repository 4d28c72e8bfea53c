"""Aggregation of counts by key, shuffling the keys in compressed blocks.

Most n-grams in a corpus occur once, so map-side aggregation saves little, and as ordinary rows they would be
several times the size of the text. Sorted and split into byte planes, they take about four bytes each. Keys are
hash-partitioned on all their columns, so even the most frequent word or context is spread over all shards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from dinemart.llm.hash_arrays import (
    group_by_shard,
    hash_rows,
    downcast_unsigned,
    sort_with_indices,
)

BLOCKS_SCHEMA = "shard int, block binary"
ROWS_PER_BATCH = 1_000_000
FAN_OUT_BITS = 13

_BLOCKS = pa.schema({"shard": pa.int32(), "block": pa.binary()})


class Counts(NamedTuple):
    """Key and count columns, stored as equal-length arrays of non-negative integers."""

    keys: Sequence[np.ndarray]
    counts: Sequence[np.ndarray]


class ShardRouter(NamedTuple):
    """Routes counts to ``shards`` shards in shuffle steps, each with a fan-out of at most ``2 ** fan_out_bits``.

    Partitioning a task's sums into millions of shards at once would produce single-row blocks, so each step
    resolves only the next bits of the shard id. Routing depends only on the key, so tasks are safe to retry.
    """

    shards: int
    fan_out_bits: int = FAN_OUT_BITS

    @property
    def open_bits(self) -> list[int]:
        """The number of shard id bits still unresolved after each step."""
        return [
            *range(
                (self.shards - 1).bit_length() - self.fan_out_bits,
                0,
                -self.fan_out_bits,
            ),
            0,
        ]

    def to_blocks(
        self, parts: Iterable[Counts], step: int = 0
    ) -> Iterator[pa.RecordBatch]:
        """Aggregate partial counts in batches of bounded size, and partition each result into blocks."""
        buffer, buffered_rows = [], 0
        for part in parts:
            buffer.append(part)
            buffered_rows += len(part.keys[0])
            if buffered_rows >= ROWS_PER_BATCH:
                yield self.blocks_of(sum_by_key(buffer), step)
                buffer, buffered_rows = [], 0
        if buffer:
            yield self.blocks_of(sum_by_key(buffer), step)

    def blocks_of(self, rows: Counts, step: int = 0) -> pa.RecordBatch:
        """Build one block per target partition of a step. Rows are sorted by the first key, which is delta-encoded."""
        first_key, order = sort_with_indices(rows.keys[0])
        other_columns = [
            column.take(order) for column in (*rows.keys[1:], *rows.counts)
        ]
        hashes = hash_rows([first_key, *other_columns[: len(rows.keys) - 1]])
        compressor = zstandard.ZstdCompressor(level=1)
        blocks = {
            shard: _compress_columns(
                compressor,
                [
                    np.diff(first_key[indices], prepend=first_key.dtype.type(0)),
                    *(c[indices] for c in other_columns),
                ],
            )
            for shard, indices in group_by_shard(
                hashes, self.shards, self.open_bits[step]
            )
        }
        return pa.record_batch([list(blocks), list(blocks.values())], schema=_BLOCKS)

    def gathered(self, blocks_df: DataFrame, keys: int) -> GroupedData:
        """Shuffle the first step's blocks through the remaining steps and group them by shard."""
        for step in range(1, len(self.open_bits)):
            shuffled_df = blocks_df.repartition("shard").sortWithinPartitions("shard")
            blocks_df = shuffled_df.mapInArrow(
                partial(self._relayed, keys, step), BLOCKS_SCHEMA
            )
        return blocks_df.groupBy("shard")

    def _relayed(
        self, keys: int, step: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, shard_rows in groupby(rows, itemgetter("shard")):
            yield from self.to_blocks(
                _decode_blocks(map(itemgetter("block"), shard_rows), keys), step
            )


def sum_by_key(parts: Sequence[Counts]) -> Counts:
    """Sum partial counts, returning one row per distinct key."""
    keys = [np.concatenate(columns) for columns in zip(*(part.keys for part in parts))]
    hashes, order = sort_with_indices(hash_rows(keys))
    is_group_end = np.ones(len(hashes), bool)
    is_group_end[:-1] = hashes[:-1] != hashes[1:]
    group_ends = np.flatnonzero(is_group_end)
    counts = (
        np.concatenate(columns) for columns in zip(*(part.counts for part in parts))
    )
    unique_indices = order.take(group_ends)

    def sum_groups(count: np.ndarray) -> np.ndarray:
        if not count.any():
            return np.zeros(len(group_ends), np.uint8)
        return downcast_unsigned(
            np.diff(
                np.cumsum(count.take(order), dtype=np.int64).take(group_ends), prepend=0
            )
        )

    return Counts(
        [downcast_unsigned(key.take(unique_indices)) for key in keys],
        [sum_groups(count) for count in counts],
    )


def merge_blocks(blocks: pa.Table, keys: int) -> Counts:
    """Decode a shard's blocks and sum their counts, grouping by the first ``keys`` columns."""
    return sum_by_key(list(_decode_blocks(blocks["block"].to_pylist(), keys)))


def _decode_blocks(blocks: Iterable[bytes], keys: int) -> Iterator[Counts]:
    decompressor = zstandard.ZstdDecompressor()
    for block in blocks:
        deltas, *other_columns = _decompress_columns(decompressor, block)
        columns = [
            downcast_unsigned(np.cumsum(deltas, dtype=np.uint64)),
            *other_columns,
        ]
        yield Counts(columns[:keys], columns[keys:])


def _compress_columns(
    compressor: zstandard.ZstdCompressor, columns: Sequence[np.ndarray]
) -> bytes:
    """Encode column widths, then compressed byte planes. Each plane ends a zstd block to get its own entropy coding."""
    stream = compressor.compressobj(size=sum(column.nbytes for column in columns))
    chunks = [bytes([len(columns), *(column.itemsize for column in columns)])]
    for column in columns:
        for plane in column.view(np.uint8).reshape(len(column), -1).T:
            chunks += stream.compress(plane.tobytes()), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*chunks, stream.flush()])


def _decompress_columns(
    decompressor: zstandard.ZstdDecompressor, block: bytes
) -> Iterator[np.ndarray]:
    widths = block[1 : 1 + block[0]]
    payload = block[1 + block[0] :]
    planes = np.frombuffer(decompressor.decompress(payload), np.uint8).reshape(
        sum(widths), -1
    )
    for width in widths:
        yield np.stack(planes[:width], axis=1).view(f"u{width}").ravel()
        planes = planes[width:]
