"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dinemart.llm.columns import document_key
from dinemart.llm.pivot_tables import find_hamming_edges
from dinemart.llm.workers import as_bytes, map_texts
from dinemart.operators.components import connected_components
from dinemart.operators.joins import join_lookup
from dinemart.operators.ranking import first_per_group
from dinemart.session import materialise

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

_SHINGLE_BATCH_SIZE = 65_536


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and each connected component is labelled with
    its smallest document id. No edges are missed. Fingerprints are deduplicated before any pairs are compared.

    Null and blank texts have fingerprint 0 and are matched like any other. Rows with null or duplicate ids are grouped
    by their own texts; a component with only null ids has a null ``component_id``. Other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    groups = join_lookup(
        fingerprints, _find_representatives(fingerprints, max_distance), "fingerprint"
    )
    return groups.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component, with all its columns: the row with the smallest id, nulls last.

    Ties between rows with the same id and text are broken by a hash of the other columns.
    """
    # Join on strings: struct keys would be cast to a common type, which would shuffle the texts a second time.
    representatives = _find_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance
    ).selectExpr("string(leader) AS key")
    keyed = docs.select(
        F.struct("*").alias("row"), document_key().cast("string").alias("key")
    )
    tiebreaker = F.xxhash64(F.col("row").dropFields("text").cast("string"))
    return (
        first_per_group(keyed, ["key"], [tiebreaker])
        .join(representatives.distinct(), "key", "left_semi")
        .select("row.*")
    )


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed fingerprint of a full text. Each bit is the majority vote of the shingle hashes; ties give 0.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than ``shingle_words``
    words forms a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _simhash_batch(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [simhash(text, shingle_words) for text in as_bytes(texts)], pa.int64()
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = map_texts(
        docs.sparkSession, "text", partial(_simhash_batch, shingle_words), "long"
    )
    return materialise(
        docs.select(document_key().alias("key"), fingerprint.alias("fingerprint"))
    )


def _find_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to its ``leader``, the key of the first document in its component."""
    first_key = F.min(
        F.struct(F.col("key.doc_id").isNull().alias("nameless"), "key")
    ).alias("first")
    deduplicated = materialise(fingerprints.groupBy("fingerprint").agg(first_key))
    components = connected_components(
        find_hamming_edges(deduplicated, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = deduplicated.join(components, "fingerprint", "left")
    members = members.withColumn("component", F.coalesce("component", "fingerprint"))
    representatives = members.groupBy("component").agg(
        F.min("first").key.alias("leader")
    )
    return join_lookup(members, representatives, "component").select(
        "fingerprint", "leader"
    )
