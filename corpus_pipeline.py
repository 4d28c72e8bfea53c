"""Corpus preprocessing pipeline: quality filtering, near-deduplication, secret redaction and sequence packing.

Each stage takes a SparkSession, the previous stage's output and the location of the corpus tables.
All stages except the last preserve the input columns. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.llm.packing import pack_pieces, tokenize_pieces
from dinemart.llm.queries import (
    BYTE_LEVEL_TOKENIZER,
    fit_quality_model,
    read_corpus,
    tokenizer_file,
)
from dinemart.llm.secret_scan import redact_secrets
from dinemart.llm.simhash import drop_near_duplicates
from dinemart.session import materialise, release_materialised


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows the quality classifier rejects, including null and blank texts. Duplicates get the same result."""
    return fit_quality_model(spark, sf_dir).keep_good(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and SimHash near duplicates, keeping the row with the smallest id per group (nulls last)."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` for changed texts. Keep all rows, including those with nulls."""
    return redact_secrets(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each text chunk with its token ``ids``, checksum and sequence position. Null text counts as empty."""
    packed_df = pack_pieces(tokenize_pieces(docs, tokenizer_file(BYTE_LEVEL_TOKENIZER)))
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, materialising each stage's output in the shared directory.

    Each output is deleted once the next is complete, so at most two intermediate copies of the corpus exist.
    """
    docs = source_df = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        previous_df = docs
        docs = materialise(stage(spark, docs, sf_dir))
        if previous_df is not source_df:
            release_materialised(previous_df)
    return docs
