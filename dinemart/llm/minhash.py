"""Compact document fingerprints using one-permutation MinHash, as Spark SQL expressions that need no shuffle.

Shingles are hashed once and partitioned into bins (Li, Owen and Zhang, 2012). Empty bins are filled by optimal
densification (Shrivastava, 2017), and only a few low-order bits of each bin are kept (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinemart.llm.columns import let

_WORD_BITS = 64
_HASH_BITS = 63
_DIRECT_PROBES = 12


@dataclass(frozen=True)
class MinHash:
    """A fingerprint scheme: ``bins`` bins of ``bits`` bits over shingles of ``shingle_words`` lowercased words."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins.bit_count() != 1
            or self.bins * self.bits < _WORD_BITS
        ):
            raise ValueError(
                "bins and bits must be powers of two that fill 64 bits, with at most 32 bits a bin"
            )

    def add_fingerprints(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``fingerprint`` column, computed from each row's ``text``."""
        return docs.withColumn("fingerprint", self.fingerprint(F.col("text")))

    def fingerprint(self, text: Column) -> Column:
        """Compute a deterministic fingerprint of the full text, packed into an array of longs.

        A text with fewer than ``shingle_words`` words is a single shingle, so null, empty and blank texts match each
        other and nothing else.
        """
        return let(
            let(self._minima(self._shingle_hashes(text)), self._densified), self._packed
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingle sets from their fingerprints.

        The estimate is corrected for random bin collisions, which occur with probability ``1 / 2 ** bits``.
        """
        lowest_bits = sum(1 << shift for shift in range(0, _WORD_BITS, self.bits))
        mask = F.lit(int.from_bytes(lowest_bits.to_bytes(8), signed=True))

        def count_mismatches(a: Column, b: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(a.bitwiseXOR(b), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda x, y: x.bitwiseOR(y), shifted).bitwiseAND(mask)
            )

        mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatches), F.lit(0), lambda acc, x: acc + x
        )
        return F.greatest(
            1 - mismatches / (self.bins * (1 - 0.5**self.bits)), F.lit(0.0)
        )

    @property
    def _value_bits(self) -> int:
        """Number of hash bits remaining after the leading bits that select the bin."""
        return _HASH_BITS - (self.bins.bit_length() - 1)

    def _shingle_hashes(self, text: Column) -> Column:
        def hash_shingles(words: Column) -> Column:
            starts = F.sequence(
                F.lit(1), F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
            )
            return F.transform(
                starts,
                lambda start: F.shiftrightunsigned(
                    F.xxhash64(F.slice(words, start, self.shingle_words)), 1
                ),
            )

        words = F.array_remove(
            F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), ""
        )
        return let(F.transform(words, lambda word: F.xxhash64(word)), hash_shingles)

    def _minima(self, hashes: Column) -> Column:
        """Return each bin's minimum hash, or null if empty. A max-value sentinel per bin ensures none is missing."""
        max_value = (1 << self._value_bits) - 1
        sentinels = F.sequence(
            F.lit(max_value), F.lit((1 << _HASH_BITS) - 1), F.lit(max_value + 1)
        )

        def keep_first_per_bin(ordered: Column) -> Column:
            return F.filter(
                ordered,
                lambda value, i: (i == 0)
                | (value.bitwiseXOR(F.get(ordered, i - 1)) > max_value),
            )

        minima = let(F.sort_array(F.concat(hashes, sentinels)), keep_first_per_bin)
        return F.transform(
            minima,
            lambda value: F.when(value.bitwiseAND(max_value) != max_value, value),
        )

    def _densified(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its random probe sequence, which all texts share.

        The first ``_DIRECT_PROBES`` probes are tried in turn. The rest are ordered by a hash of both bin indices, so
        a sparse text only needs to rank its non-empty bins and the search always succeeds.
        """

        def fill_empty_bins(candidates: Column) -> Column:
            def fill_bin(bin_min: Column, bin_index: Column) -> Column:
                def probe_key(source: Column) -> Column:
                    return F.struct(
                        F.xxhash64(bin_index, F.shiftright(source, self._value_bits)),
                        source.alias("value"),
                    )

                probes = (
                    F.xxhash64(bin_index, F.lit(n)).bitwiseAND(self.bins - 1)
                    for n in range(_DIRECT_PROBES)
                )
                probed_values = (F.get(minima, probe.cast("int")) for probe in probes)
                fill_value = F.coalesce(
                    *probed_values,
                    F.array_min(F.transform(candidates, probe_key)).value,
                )
                # Rehash with the bin index, or bins filled from the same source would have correlated collisions.
                return F.coalesce(bin_min, F.xxhash64(fill_value, bin_index))

            return F.transform(minima, fill_bin)

        return let(F.filter(minima, lambda value: value.isNotNull()), fill_empty_bins)

    def _packed(self, values: Column) -> Column:
        bins_per_word = _WORD_BITS // self.bits

        def append_bits(word: Column, value: Column) -> Column:
            return F.shiftleft(word, self.bits).bitwiseOR(
                value.bitwiseAND((1 << self.bits) - 1)
            )

        starts = F.sequence(F.lit(1), F.lit(self.bins), F.lit(bins_per_word))
        zero = F.lit(0).cast("long")
        return F.transform(
            starts,
            lambda start: F.aggregate(
                F.slice(values, start, bins_per_word), zero, append_bits
            ),
        )


def fingerprint_hex(fingerprint: Column) -> Column:
    """Format a packed fingerprint as a lowercase hex string."""
    return F.array_join(
        F.transform(fingerprint, lambda word: F.lower(F.lpad(F.hex(word), 16, "0"))), ""
    )
