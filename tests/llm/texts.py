"""Generators for synthetic test texts, including deliberate edge cases."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "spans",
    "fingerprint",
    "position",
    "slice",
    "draw",
    "count",
    "label",
    "score",
    "ids",
)

_SYLLABLES = "th er on an re he in ed nd ha at en es or nt ea ti st é ñ ß".split()
_EDGE_CASE_FRAGMENTS = [
    *"ab '.1\t\n\r\x0b\x0c\x00\x1f\x85\xa0 　▁ÉÀ梦😀\U000e0041�﻿",
    "  ",
    " ",
    " ",
    "'s",
    "the",
    "<s>",
]


def make_prose(seed: int, num_words: int) -> str:
    """Generate text from synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    ranks = (int(5000 ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(random.Random(rank).choices(_SYLLABLES, k=len(str(rank))))
        for rank in ranks
    )


def awkward(seed: int) -> str:
    """Generate a random mix of whitespace, control characters, uncommon Unicode and special tokens."""
    rng = random.Random(seed)
    return "".join(
        rng.choices([*_EDGE_CASE_FRAGMENTS, "<|endoftext|>"], k=rng.randrange(40))
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank, short and very long texts, duplicate texts, rows and IDs, and a null ID."""
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "two  Words",
        make_prose(0, 30_000),
        *[make_prose(1, 80)] * 2,
        *map(awkward, range(8)),
    ]
    return [
        *enumerate(texts),
        (6, make_prose(1, 80)),
        (6, make_prose(2, 40)),
        (None, make_prose(3, 60)),
    ]


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame of up to three partitions via Arrow, so reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(3)
