"""Pack tokenized documents into fixed-length training sequences using best-fit decreasing (Ding et al., 2024).

Pieces of equal length are interchangeable, so bin assignment depends only on the histogram of piece lengths.
Spark tokenizes the documents and computes the histogram, the driver builds a placement plan from it, and Spark then
numbers the pieces within each length and joins them to the plan. The result is equivalent to a single best-fit pass
over the whole corpus, regardless of its size.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinemart.llm.byte_level import ByteLevelTokenizer
from dinemart.llm.columns import text_or_empty
from dinemart.llm.numbering import with_group_position, seeded_uniform
from dinemart.llm.words import CachingEncoder
from dinemart.llm.workers import bounded_slices, prepare_workers
from dinemart.session import materialise

SEQUENCE_LENGTH = 2048
END_ID = 0

_TOKEN_ID_DTYPE = np.dtype("<u4")


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Encode each full ``text`` with a byte-level BPE tokenizer, append ``end_id``, and split it into pieces.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian 32-bit integers). Only documents longer than ``sequence_length`` are split: the first piece holds
    the remainder and the rest are full length. Null or empty text yields only ``end_id``. Rows are encoded
    independently, regardless of ``doc_id``, and other columns are ignored.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    encoder = spark.sparkContext.broadcast(
        CachingEncoder(ByteLevelTokenizer(tokenizer_path).encode_words)
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in bounded_slices(batch["text"]):
                yield _split_into_pieces(
                    batch["doc_id"][chunk],
                    encoder.value.encode(batch["text"][chunk]),
                    sequence_length,
                    end_id,
                )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add or overwrite each piece's ``sequence_id`` and ``offset`` in that sequence, both zero-based with no gaps.

    Requires ``doc_id``, ``piece`` and a ``length`` between 1 and ``sequence_length``; other columns pass through.
    Pieces of equal length are ordered by a hash of their id to randomise document order.
    Duplicate rows are placed separately, and empty input returns no rows.
    """
    spark = pieces.sparkSession
    pieces = materialise(pieces.drop("sequence_id", "offset"))
    length = F.col("length").cast("long")
    length_counts = dict(
        pieces.groupBy(F.when(length.between(1, sequence_length), length))
        .count()
        .collect()
    )
    if None in length_counts:
        raise ValueError(f"every piece must have from 1 to {sequence_length} tokens")
    runs = np.array(
        list(best_fit_decreasing(length_counts, sequence_length)), np.int64
    ).reshape(-1, len(PlacementRun._fields))
    plan = spark.createDataFrame(pa.table(dict(zip(PlacementRun._fields, runs.T))))

    with_sort_key = pieces.select(
        F.struct("*").alias("row"),
        length,
        seeded_uniform(0, "doc_id", "piece").alias("draw"),
    )
    numbered = with_group_position(
        with_sort_key, ["length"], "draw", [F.xxhash64(F.col("row").cast("string"))]
    )
    index_in_run = F.col("position") - F.col("first_piece")
    assigned = numbered.join(F.broadcast(plan), "length").filter(
        (index_in_run >= 0) & (index_in_run < F.col("pieces"))
    )
    return assigned.select(
        "row.*",
        (
            F.col("first_bin") + F.call_function("div", index_in_run, F.col("per_bin"))
        ).alias("sequence_id"),
        (F.col("filled") + index_in_run % F.col("per_bin") * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ordered ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


class PlacementRun(NamedTuple):
    """A run of equal-length pieces, assigned ``per_bin`` at a time to consecutive bins holding ``filled`` tokens."""

    length: int
    first_piece: int
    pieces: int
    first_bin: int
    per_bin: int
    filled: int


def best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[PlacementRun]:
    """Assign each piece, longest first, to the fullest open bin it fits in, opening a new bin if there is none.

    A bin remains the best fit until the next piece no longer fits, and bins with the same free space come next, so
    one lookup covers a whole run. Each length adds at most two bin ranges, and a bin holds fewer than
    ``sqrt(2 * capacity)`` distinct lengths, so there are fewer than ``3 * capacity ** 1.5`` runs for any corpus size.
    """
    open_bins, num_bins = OpenBins(capacity), 0
    for length, count in sorted(length_counts.items(), reverse=True):
        remaining = count
        while remaining:
            if best_fit := open_bins.take_tightest(length):
                free_space, bins = best_fit
            else:
                free_space = capacity
                bins = range(
                    num_bins, num_bins + max(1, remaining // (capacity // length))
                )
                num_bins = bins.stop
            per_bin = min(free_space // length, remaining)
            bins_used = min(len(bins), remaining // per_bin)
            yield PlacementRun(
                length,
                count - remaining,
                bins_used * per_bin,
                bins.start,
                per_bin,
                capacity - free_space,
            )
            open_bins.add(free_space, bins[bins_used:])
            open_bins.add(free_space - per_bin * length, bins[:bins_used])
            remaining -= bins_used * per_bin


class OpenBins:
    """Bin ranges indexed by free space, with a segment tree that tracks the maximum free space in each subtree."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._bins: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, bins: range) -> None:
        if free_space and bins:
            self._bins[free_space].append(bins)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a bin range with the least free space that fits ``length``, in logarithmic time."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        bins = self._bins[free_space].pop()
        self._update(free_space)
        return free_space, bins

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._bins[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, sequence_length: int, end_id: int
) -> pa.RecordBatch:
    offsets = encoded.offsets.to_numpy().astype(np.int64)
    ids = np.insert(
        encoded.values.to_numpy().astype(_TOKEN_ID_DTYPE), offsets[1:], end_id
    )
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // sequence_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    )
    end = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * sequence_length
    )
    start = np.maximum(end - sequence_length, 0)
    byte_offsets = (
        np.concatenate([[0], np.cumsum(end - start)]) * _TOKEN_ID_DTYPE.itemsize
    )
    token_bytes = pa.Array.from_buffers(
        pa.large_binary(),
        len(doc_indices),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
    )
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        start,
        end - start,
        token_bytes.cast(pa.binary()),
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])
