"""Build shards that each preserve the corpus's source distribution, using proportional stratified interleaving."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinemart.llm.numbering import with_group_position, seeded_uniform


def assign_shards(
    df: DataFrame,
    num_shards: int,
    seed: int = 0,
    stratum: str = "source",
    key: str | Sequence[str] = "doc_id",
) -> DataFrame:
    """Add each row's zero-based ``shard`` and ``slot`` within that shard, replacing existing columns of those names.

    Rows in each stratum are ranked by a seeded hash of ``key``. Dividing rank by stratum size spreads every stratum
    evenly from 0 to 1, so any contiguous range in that order has the same distribution as the full dataset. The
    ordered rows are split into ``num_shards`` ranges whose sizes differ by at most one. The result does not depend
    on partitioning.

    Null is treated as a regular stratum or key value. Rows that share a key, including duplicates, each get their own
    slot, in an order determined by their content. With fewer rows than shards, some shards are empty.

    Rows that share a key are ranked in one task. If many null or duplicate ids cause skew, use a composite key such
    as ``["doc_id", "text"]``. This spreads them across tasks at the cost of reading those columns more than once.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    df = df.drop("shard", "slot")
    key_cols = [key] if isinstance(key, str) else list(key)
    interleaved = with_group_position(
        _with_fractional_rank(df, seed, stratum, key_cols),
        group=[],
        draw="fraction",
        ties=["stratum"],
        outline=_with_fractional_rank(
            df.select(*dict.fromkeys([stratum, *key_cols])), seed, stratum, key_cols
        ),
    )
    sharded = interleaved.withColumn(
        "shard", F.expr(f"position * {num_shards} div group_size")
    )
    slot = F.expr(
        f"position - (shard * group_size + {num_shards - 1}) div {num_shards}"
    )
    return sharded.select("row.*", F.col("shard").cast("int"), slot.alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order gives slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _with_fractional_rank(
    df: DataFrame, seed: int, stratum: str, key_cols: Sequence[str]
) -> DataFrame:
    """Return each ``row`` with its ``stratum`` and its fractional rank within that stratum.

    Each stratum gets its own seeded offset. Otherwise all single-row strata would land in the same shard.
    """
    randomised = df.select(
        F.struct("*").alias("row"),
        F.struct(stratum).alias("stratum"),
        seeded_uniform(seed, *key_cols).alias("draw"),
    )
    ranked = with_group_position(
        randomised, ["stratum"], "draw", [F.xxhash64(F.col("row").cast("string"))]
    )
    fraction = (F.col("position") + seeded_uniform(seed, "stratum")) / F.col(
        "group_size"
    )
    return ranked.select("row", "stratum", fraction.alias("fraction"))
