"""Exact top-k search by integer inner product, over a forest of M-trees.

Candidates and queries are each hash-partitioned by id into blocks of bounded size, so duplicate vectors are spread
evenly. Each task builds the tree for one block of candidates and searches it for one block of queries.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from dinemart.llm.metric_tree import PAGE_SIZE, MetricTree
from dinemart.llm.workers import prepare_workers

SCALE = 256
COMPONENTS_PER_BLOCK = 1 << 20

_MAX_SQUARED_NORM = 2.0**62
_MATCHES_SCHEMA = pa.schema(dict.fromkeys(("query_id", "vec_id", "score"), pa.int64()))


def quantise_embeddings(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` with ``floor(scale * x)`` for each component ``x`` of ``embedding``.

    Drops rows with a null id, a null vector, a null or non-finite component, or a norm large enough for scores to
    overflow 64 bits. Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid = embeddings.filter(
        F.col("vec_id").isNotNull() & (squared_norm <= _MAX_SQUARED_NORM)
    )
    return valid.select(
        F.col("vec_id").cast("long"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    components_per_block: int = COMPONENTS_PER_BLOCK,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format returned by ``quantise_embeddings``. A query never matches its own id, ties go to
    the smaller id, and all candidates are returned if there are fewer than ``k``. Shorter vectors are zero-padded.
    Rows that share an id are deduplicated to the minimum vector. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    prepare_workers(queries.sparkSession)
    num_query_blocks = _block_count(queries, components_per_block)
    num_trees = max(
        _block_count(candidates, components_per_block),
        queries.sparkSession.sparkContext.defaultParallelism,
    )

    def search_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        if not len(query_block) or not len(candidate_block):
            return _MATCHES_SCHEMA.empty_table()
        dim = max(
            pc.max(pc.list_value_length(block["vector"])).as_py()
            for block in (query_block, candidate_block)
        )
        query_ids = query_block["vec_id"].to_numpy()
        tree = MetricTree(
            candidate_block["vec_id"].to_numpy(),
            _to_matrix(candidate_block, dim),
            page_size,
        )
        matches = tree.search(query_ids, _to_matrix(query_block, dim), k)
        return pa.table(
            [query_ids[matches.queries], matches.ids, matches.scores],
            schema=_MATCHES_SCHEMA,
        )

    tiles = _group_by_tile(
        queries, "block", num_query_blocks, "tree", num_trees
    ).cogroup(_group_by_tile(candidates, "tree", num_trees, "block", num_query_blocks))
    matches = tiles.applyInArrow(search_tile, "query_id long, vec_id long, score long")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _block_count(df: DataFrame, components_per_block: int) -> int:
    (num_components,) = df.agg(F.sum(F.size("vector") + 1)).first()
    return math.ceil((num_components or 1) / components_per_block)


def _group_by_tile(
    df: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> GroupedData:
    """Group vectors into tiles, hashing each to one ``bucket_col`` value and replicating it across ``replica_col``."""
    vectors = df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return vectors.select(
        F.col("vec_id").alias("vec_id"),
        "vector",
        F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int").alias(bucket_col),
        F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_col),
    ).groupBy("block", "tree")


def _to_matrix(table: pa.Table, dim: int) -> np.ndarray:
    matrix = np.zeros((len(table), dim), np.int64)
    sizes = pc.list_value_length(table["vector"]).to_numpy()
    matrix[np.arange(dim) < sizes[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return matrix
