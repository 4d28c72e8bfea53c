"""Lookup tables from 64-bit hashes to counts, stored as sorted arrays that workers memory-map.

A table is sharded by the leading bits of the hash. The next bits select a small bucket in the shard's sorted
array, so only the low bits need to be stored. Rows of counts are dictionary-encoded. Mapped pages are read
on demand and shared by all workers on a machine, so a table may be far larger than a worker's memory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.sources.storage import StoragePath

FILES_SCHEMA = "name string, shard int, content binary"

_BUCKET_SIZE = 16
_COUNT_OVERFLOW_MARKER = 255
_MAX_OPEN_SHARDS = 8192
_ROWS_PER_CHUNK = 16_384
_LOW_32_MASK = np.uint64(2**32 - 1)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash per row across columns of non-negative integers."""
    hashes = np.full(len(columns[0]), _ODD_MULTIPLIER)
    for start in range(0, len(hashes), _ROWS_PER_CHUNK):
        row_slice = slice(start, start + _ROWS_PER_CHUNK)
        chunk = hashes[row_slice]
        for values in (*(column[row_slice] for column in columns), np.uint64(0)):
            chunk += values.astype(np.uint64, copy=False)
            chunk *= _ODD_MULTIPLIER
            chunk ^= chunk >> 32
    return hashes


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative integers in ascending order, returning the values and their original indices.

    Sorting values with their index packed into the low bits is several times faster than ``argsort``.
    """
    index_bits = len(values).bit_length()
    truncated_bits = max(int(values.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed = values.astype(np.uint64)
    packed >>= truncated_bits
    packed <<= index_bits
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    packed &= 2**index_bits - 1
    order = packed.view(np.intp)
    sorted_values = values.take(order)
    if truncated_bits and (sorted_values[1:] < sorted_values[:-1]).any():
        corrected_order = np.argsort(sorted_values, kind="stable")
        return sorted_values[corrected_order], order[corrected_order]
    return sorted_values, order


def distinct_rows(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one row index per distinct hash, and the inverse indices mapping each row to its distinct hash."""
    inverse_indices, unique_hashes = pd.factorize(hashes)
    unique_indices = np.empty(len(unique_hashes), np.intp)
    unique_indices[inverse_indices] = np.arange(len(inverse_indices))
    return unique_indices, inverse_indices


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest unsigned dtype that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def group_by_shard(
    hashes: np.ndarray, num_shards: int, unresolved_bits: int = 0
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the id of each non-empty shard with the indices of its hashes in ascending order.

    The lowest ``unresolved_bits`` bits of the shard id are dropped, which groups adjacent shards together.
    """
    shard_ids = downcast_unsigned(
        (hashes >> 32) * np.uint64(num_shards) >> (32 + unresolved_bits)
    )
    order = np.argsort(shard_ids, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(shard_ids[order])) + 1)
    return ((int(shard_ids[indices[0]]), indices) for indices in groups if len(indices))


def serialize_shard(
    hashes: np.ndarray,
    counts: Sequence[np.ndarray],
    num_shards: int,
    whole_hashes: bool = False,
) -> bytes:
    """Serialize a shard to Arrow IPC. Without ``whole_hashes``, the lookup false positive rate is 4 in 10 ** 9."""
    num_buckets = max(1, len(hashes) // _BUCKET_SIZE)
    bucket_ids = _bucket_index(hashes, num_shards, num_buckets)
    _, order = sort_with_indices(
        hashes
        if whole_hashes
        else bucket_ids.astype(np.uint64) << 32 | hashes & _LOW_32_MASK
    )
    unique_indices, inverse_indices = distinct_rows(hash_rows(counts))
    frequency_order = np.argsort(-np.bincount(inverse_indices), kind="stable")
    codes = np.argsort(frequency_order)[inverse_indices[order]]
    arrays = {
        "starts": downcast_unsigned(
            np.concatenate(
                [[0], np.cumsum(np.bincount(bucket_ids, minlength=num_buckets))]
            )
        ),
        "hashes": hashes[order].astype(np.uint64 if whole_hashes else np.uint32),
        "codes": np.minimum(codes, _COUNT_OVERFLOW_MARKER).astype(np.uint8),
        "rare_at": np.flatnonzero(codes >= _COUNT_OVERFLOW_MARKER).astype(np.uint32),
        "rare_codes": downcast_unsigned(codes[codes >= _COUNT_OVERFLOW_MARKER]),
        **{
            f"counts_{i}": downcast_unsigned(column[unique_indices[frequency_order]])
            for i, column in enumerate(counts)
        },
    }
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def write_files(files_df: DataFrame, output_dir: str) -> None:
    """Write each row's ``content`` byte for byte to a new directory, partitioned by ``name`` and ``shard``.

    This uses Spark's writer, so any Hadoop file system is supported and failed tasks leave no partial output.
    """
    files_df.withColumn("content", F.col("content").cast("string")).write.partitionBy(
        "name", "shard"
    ).text(output_dir, "none")


class MappedFolder(NamedTuple):
    """A directory reference that workers can resolve to a local path."""

    path: str
    mounted: bool

    @classmethod
    def of(cls, spark: SparkSession, directory: str) -> MappedFolder:
        """Reference a mounted directory in place. For other file systems, have Spark copy it once to each executor."""
        storage_path = StoragePath(spark, directory)
        if storage_path.uri().startswith("file:"):
            return cls(storage_path.absolute_path(), mounted=True)
        spark.sparkContext.addFile(storage_path.uri(), recursive=True)
        return cls(Path(storage_path.absolute_path()).name, mounted=False)

    def local_path(self) -> Path:
        return Path(self.path if self.mounted else SparkFiles.get(self.path))


class HashTable:
    """A memory-mapped lookup table written by ``write_files``, with ``width`` counts per hash."""

    def __init__(self, directory: Path, name: str, num_shards: int, width: int) -> None:
        if not directory.is_dir():
            raise FileNotFoundError(f"{directory} cannot be reached from this machine")
        self._shards, self._width = num_shards, width
        self._arrays = lru_cache(_MAX_OPEN_SHARDS)(
            lambda shard: _mmap_shard(directory / f"name={name}" / f"shard={shard}")
        )

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the counts as an array of shape ``(width, len(hashes))``, with zeros for missing hashes."""
        counts = np.zeros((self._width, len(hashes)), np.int64)
        for shard, query_indices in group_by_shard(hashes, self._shards):
            if arrays := self._arrays(shard):
                (
                    bucket_offsets,
                    stored_hashes,
                    codes,
                    overflow_positions,
                    overflow_codes,
                    *count_columns,
                ) = arrays
                hits, positions = _search_buckets(
                    bucket_offsets,
                    stored_hashes,
                    hashes.take(query_indices),
                    self._shards,
                )
                hit_codes = codes.take(positions).astype(np.intp)
                output_indices = query_indices.take(hits)
                overflow_hits = np.flatnonzero(hit_codes == _COUNT_OVERFLOW_MARKER)
                hit_codes[overflow_hits] = overflow_codes[
                    np.searchsorted(
                        overflow_positions,
                        positions[overflow_hits].astype(overflow_positions.dtype),
                    )
                ]
                for row, column in zip(counts, count_columns):
                    row[output_indices] = column.take(hit_codes).astype(np.int64)
        return counts


def _mmap_shard(shard_dir: Path) -> list[np.ndarray]:
    """Memory-map a shard's arrays without loading them. An empty shard has no file and returns an empty list."""
    for path in shard_dir.glob("part-*"):
        with pa.memory_map(str(path)) as file:
            return [
                column.values.to_numpy()
                for column in pa.ipc.open_stream(file).read_next_batch().columns
            ]
    return []


def _bucket_index(hashes: np.ndarray, num_shards: int, num_buckets: int) -> np.ndarray:
    return (
        ((hashes >> 32) * np.uint64(num_shards) & _LOW_32_MASK) * np.uint64(num_buckets)
        >> 32
    ).view(np.intp)


def _search_buckets(
    bucket_offsets: np.ndarray,
    stored_hashes: np.ndarray,
    hashes: np.ndarray,
    num_shards: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matched hashes and their stored positions, using a vectorised binary search of buckets."""
    bucket_ids = _bucket_index(hashes, num_shards, len(bucket_offsets) - 1)
    targets = hashes.astype(stored_hashes.dtype)
    low = bucket_offsets.take(bucket_ids).astype(np.intp)
    high = bucket_offsets[1:].take(bucket_ids).astype(np.intp) - 1
    positions = np.minimum(low, high)
    for power in reversed(range(int((high - positions).max()).bit_length())):
        probe = np.minimum(positions + (1 << power), high)
        positions += (probe - positions) * (stored_hashes.take(probe) <= targets)
    hits = np.flatnonzero((stored_hashes.take(positions) == targets) & (low <= high))
    return hits, positions[hits]
