"""Fixed-size fingerprints and sketches for comparing sets without collecting their members."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SKETCH_WORDS = 4


def set_fingerprint(member: Column) -> Column:
    """Aggregate non-null members, which must be distinct, into a 128-bit hash. Return null if there are none."""
    hash_halves = (
        F.bit_xor(F.when(member.isNotNull(), F.xxhash64(F.lit(seed), member)))
        for seed in (1, 2)
    )
    return F.when(F.count(member) > 0, F.array(*hash_halves))


def set_sketch(member: Column) -> Column:
    """Aggregate distinct members into their ``size`` and a 256-bit bitmap, ``bits``, where each flips one bit."""
    member_hash = F.xxhash64(member)
    mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.shiftrightunsigned(member_hash, 58).cast("int"),
    )
    words = (
        F.bit_xor(F.when(F.pmod(member_hash, SKETCH_WORDS) == i, mask).otherwise(0))
        for i in range(SKETCH_WORDS)
    )
    return F.struct(F.count("*").alias("size"), F.array(*words).alias("bits"))


def overlap_upper_bound(left: Column, right: Column) -> Column:
    """Return an upper bound on the intersection size of two sketched sets (Sandes, Teodoro and Melo, 2020).

    Each differing bit implies a member of the symmetric difference, so the bound never underestimates.
    It is close to exact for sets that differ by up to a few dozen members.
    """
    hamming_distance = sum(
        F.bit_count(left["bits"][i].bitwiseXOR(right["bits"][i]))
        for i in range(SKETCH_WORDS)
    )
    return F.least(
        left["size"],
        right["size"],
        F.shiftright(left["size"] + right["size"] - hamming_distance, 1),
    )
