"""Queries that run each corpus operator on its full table with production settings, given a session and a location.

Large outputs such as token ids are reported as digests; the underlying operators return them in full.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.llm.columns import is_held_out, text_or_empty
from dinemart.llm.language_model import LanguageModel
from dinemart.llm.main_text import extract_main_text
from dinemart.llm.packing import pack_pieces, tokenize_pieces
from dinemart.llm.quality import THRESHOLD, QualityModel
from dinemart.llm.secret_scan import RULES, find_secrets
from dinemart.llm.sentence_pieces import round_trip
from dinemart.llm.sharding import assign_shards
from dinemart.llm.simhash import near_duplicate_groups
from dinemart.llm.vector_search import quantise_embeddings, top_inner_products

SHARDS = 40
QUALITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
QUERY_SAMPLE_INTERVAL = 50
TOP_K = 5
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
SENTENCE_PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus(
    spark: SparkSession, location: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def fit_quality_model(spark: SparkSession, location: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents at ``location``, excluding the held-out fold."""
    labels = read_corpus(spark, location, "labels").filter(~is_held_out(QUALITY_FOLDS))
    return QualityModel.fit(read_corpus(spark, location), labels)


def secret_scan(spark: SparkSession, location: str) -> DataFrame:
    """List each document's detected secrets as ``kind:start:end``, with counts and a digest of the strong matches.

    Strong matches report the full match span, so an assignment starts at the variable name.
    """
    spans = F.col("spans")
    kinds = F.lit([rule.kind for rule in RULES])

    def to_sortable_span(span: Column) -> Column:
        start = F.when(span.weak, span.start).otherwise(span.match_start).alias("start")
        kind_no = F.array_position(kinds, span.kind).alias("kind_no")
        return F.struct(start, kind_no, span.kind.alias("kind"), span.end.alias("end"))

    def format_spans(selected_spans: Column) -> Column:
        ordered = F.sort_array(F.transform(selected_spans, to_sortable_span))
        return F.array_join(
            F.transform(
                ordered, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_secrets(read_corpus(spark, location)).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(format_spans(F.filter(spans, lambda span: ~span.weak)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )


def stratified_shards(
    spark: SparkSession, location: str, num_shards: int = SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, with shards balanced by row count and stratified by source."""
    text_bytes = text_or_empty().cast("binary")
    doc_stats = read_corpus(spark, location).select(
        "doc_id",
        "source",
        (F.length(text_bytes).cast("long") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    balance_strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(doc_stats, num_shards).select(
        "doc_id",
        "size",
        "text_crc32",
        balance_strategy,
        "shard",
        "slot",
        grown_shard,
        "source",
    )


def simhash_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_corpus(spark, location))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def best_fit_packing(
    spark: SparkSession, location: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize the documents and return each piece's position in the packed training sequences."""
    pieces = tokenize_pieces(
        read_corpus(spark, location),
        tokenizer_file(BYTE_LEVEL_TOKENIZER, tokenizer_dir),
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def sentence_piece_round_trip(
    spark: SparkSession, location: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    return round_trip(
        read_corpus(spark, location),
        tokenizer_file(SENTENCE_PIECE_MODEL, tokenizer_dir),
    ).select(
        "doc_id",
        (F.length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_main_text(spark: SparkSession, location: str) -> DataFrame:
    """Extract each web page's main text, with boilerplate removed."""
    pages = extract_main_text(read_corpus(spark, location, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's quality with the k-nearest-neighbour classifier."""
    scored = fit_quality_model(spark, location).score(read_corpus(spark, location))
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out(QUALITY_FOLDS).alias("held_out"), "score", predicted
    )


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on all but the held-out fold."""
    docs = read_corpus(spark, location)
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = LanguageModel.fit(docs.filter(~held_out))
    train_tokens = F.lit(model.words.total).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Return the top five neighbours of every 50th embedding by integer inner product, excluding self-matches."""
    vectors = quantise_embeddings(read_corpus(spark, location, "embeddings"))
    return top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors, TOP_K
    )
