"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), for scoring texts by perplexity.

Spark counts every n-gram in the training texts, without pruning. Counts for each order are derived from the distinct
n-grams of the next higher order and stored as sorted hash arrays. Scoring memory-maps the arrays and needs no shuffle.

A text is tokenized into words, with ASCII letters lowercased, followed by one end-of-sequence (EOS) token.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dinemart.llm.columns import text_or_empty
from dinemart.llm.count_blocks import (
    BLOCKS_SCHEMA,
    FAN_OUT_BITS,
    Counts,
    ShardRouter,
    merge_blocks,
    sum_by_key,
)
from dinemart.llm.hash_arrays import (
    FILES_SCHEMA,
    HashTable,
    MappedFolder,
    hash_rows,
    downcast_unsigned,
    serialize_shard,
    write_files,
)
from dinemart.llm.words import split_words
from dinemart.llm.workers import as_bytes, bounded_slices, prepare_workers
from dinemart.session import new_scratch_path
from dinemart.sources.storage import StoragePath

ORDER = 3
TOKENS_PER_SHARD = 1_200_000
ADDITIVE_SMOOTHING = 0.1
SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double, score double, perplexity double"

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or too repetitive to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_UNKNOWN_ID, _BEGIN_ID, _FIRST_WORD_ID = range(3)
_EOS_TOKEN = b""
_METADATA_FILE = "model.json"


class CountStats(NamedTuple):
    """Statistics for one count table: total count, number of nonzero entries, and counts of counts for 1 to 4."""

    total: int = 0
    distinct: int = 0
    ones: int = 0
    twos: int = 0
    threes: int = 0
    fours: int = 0

    @classmethod
    def of(cls, counts: np.ndarray) -> CountStats:
        return cls(
            int(counts.sum()),
            np.count_nonzero(counts),
            *(np.count_nonzero(counts == n) for n in range(1, 5)),
        )

    def discounts(self) -> tuple[float, ...]:
        """Return the Kneser-Ney discounts for counts of 1, 2 and 3+."""
        count_freqs = self[2:]
        if not all(count_freqs):
            return FALLBACK_DISCOUNTS
        ratio = self.ones / (self.ones + 2 * self.twos)
        estimates = tuple(
            n - (n + 1) * ratio * count_freqs[n] / count_freqs[n - 1]
            for n in range(1, 4)
        )
        return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: its array path prefix, shard counts, and count statistics for ``words`` and each n-gram order."""

    arrays: str
    word_shards: int
    ngram_shards: int
    words: CountStats
    orders: tuple[CountStats, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        path: str | None = None,
        order: int = ORDER,
        tokens_per_shard: int = TOKENS_PER_SHARD,
        fan_out_bits: int = FAN_OUT_BITS,
    ) -> LanguageModel:
        """Fit a model on the full ``text`` of ``docs`` and save it to a new ``path`` or the shared scratch directory.

        Null text is treated as empty, duplicate rows are all counted, and other columns are ignored.
        Empty input gives an empty vocabulary and probability 1 for every text. ``tokens_per_shard`` and
        ``fan_out_bits`` only control partitioning and do not affect the counts.
        """
        if min(order, tokens_per_shard, fan_out_bits) < 1:
            raise ValueError(
                "the order, the tokens per shard and the fan-out bits must be at least 1"
            )
        spark = docs.sparkSession
        prepare_workers(spark)
        model_dir = StoragePath(spark, path or new_scratch_path(spark, "model"))
        if model_dir.exists():
            raise FileExistsError(f"{model_dir} exists already")
        # Executors cache local copies of the arrays under this name, so it must be unique across models.
        prefix = str(model_dir / f"arrays-{uuid.uuid4().hex}")
        texts = docs.select(text_or_empty().alias("text"))

        word_shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
        (word_stats,) = _write_tables(
            _build_vocabulary_files(texts, ShardRouter(word_shards, fan_out_bits)),
            f"{prefix}-words",
            tables=1,
        )

        shards = max(
            math.ceil(word_stats.total / tokens_per_shard),
            spark.sparkContext.defaultParallelism,
        )
        count_ngrams = partial(
            _count_ngrams, MappedFolder.of(spark, f"{prefix}-words"), word_shards, order
        )
        router = ShardRouter(shards, fan_out_bits)
        top_order_blocks = texts.mapInArrow(
            lambda batches: router.to_blocks(count_ngrams(batches)), BLOCKS_SCHEMA
        )
        files = reduce(
            DataFrame.union, _build_ngram_files(top_order_blocks, order, router)
        )
        model = cls(
            prefix,
            word_shards,
            shards,
            word_stats,
            _write_tables(files, f"{prefix}-ngrams", tables=order),
        )
        (model_dir / _METADATA_FILE).write_text(
            json.dumps({**asdict(model), "arrays": Path(prefix).name})
        )
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load the model that ``fit`` saved to ``path``."""
        model_dir = StoragePath(spark, path)
        metadata = json.loads((model_dir / _METADATA_FILE).read_text())
        order_stats = tuple(CountStats(*stats) for stats in metadata["orders"])
        shard_counts = metadata["word_shards"], metadata["ngram_shards"]
        return cls(
            str(model_dir / metadata["arrays"]),
            *shard_counts,
            CountStats(*metadata["words"]),
            order_stats,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each full ``text`` (null is treated as empty), returning one row per input row for any ``doc_id``.

        ``score`` is the log10 probability and ``perplexity`` is per token. ``base_score`` is the log10 probability
        under a unigram model with ``ADDITIVE_SMOOTHING``. ``n_known`` is how many of ``n_tokens`` are in-vocabulary.
        """
        spark = docs.sparkSession
        prepare_workers(spark)
        folders = [
            MappedFolder.of(spark, f"{self.arrays}-{kind}")
            for kind in ("words", "ngrams")
        ]

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            scorer = _Scorer(self, *(folder.local_path() for folder in folders))
            for batch in batches:
                for chunk in bounded_slices(batch["text"]):
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][chunk],
                            **scorer.scores(batch["text"][chunk]),
                        }
                    )

        texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        return texts.mapInArrow(score_batches, SCORES_SCHEMA)


class _TokenBatch(NamedTuple):
    """Tokenized texts flattened into a ``stream`` of indices into ``hashes``, each left-padded with ``len(hashes)``.

    ``at`` holds the stream positions of the non-padding tokens, and ``owners`` holds the text index of each one.
    """

    hashes: np.ndarray
    stream: np.ndarray
    at: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> _TokenBatch:
        words = split_words(pc.ascii_lower(texts))
        hashes = np.fromiter(
            map(xxh64_intdigest, [*as_bytes(words.distinct), _EOS_TOKEN]), np.uint64
        )
        word_counts = np.bincount(words.owners, minlength=len(texts))
        text_indices = np.repeat(np.arange(len(texts)), word_counts + 1)
        positions = np.arange(len(text_indices)) + (text_indices + 1) * (order - 1)
        stream = np.full(positions[-1] + 1, len(hashes))
        stream[positions] = np.insert(
            words.codes, np.cumsum(word_counts), len(hashes) - 1
        )
        return cls(hashes, stream, positions, text_indices)

    def ids_and_counts(self, vocabulary: HashTable) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary ID and training count of each distinct token, indexed by the values in ``stream``."""
        ids, counts = vocabulary.look_up(hash_rows([self.hashes]))
        return (
            downcast_unsigned(
                np.append(np.where(counts > 0, ids, _UNKNOWN_ID), _BEGIN_ID)
            ),
            counts,
        )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[_TokenBatch]:
    return (
        _TokenBatch.of(batch["text"][chunk], order)
        for batch in batches
        for chunk in bounded_slices(batch["text"])
    )


def _build_vocabulary_files(texts: DataFrame, router: ShardRouter) -> DataFrame:
    word_counts = texts.mapInArrow(
        lambda batches: router.to_blocks(_count_words(batches)), BLOCKS_SCHEMA
    )
    return router.gathered(word_counts, keys=1).applyInArrow(
        lambda blocks: _build_vocabulary_shard(blocks, router.shards), FILES_SCHEMA
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Counts]:
    return (
        Counts([tokens.hashes], [np.bincount(tokens.stream)])
        for tokens in _tokenize_batches(batches, 1)
    )


def _build_vocabulary_shard(blocks: pa.Table, shards: int) -> pa.Table:
    """Build one vocabulary shard. IDs are interleaved across shards by rank, so frequent words get small IDs."""
    shard_id = blocks["shard"][0].as_py()
    (word_hashes,), (counts,) = merge_blocks(blocks, keys=1)
    rank = np.argsort(np.lexsort((word_hashes, counts))[::-1])
    ids = rank * shards + shard_id + _FIRST_WORD_ID
    return _build_file_rows(
        1,
        shard_id,
        serialize_shard(
            hash_rows([word_hashes]), [ids, counts], shards, whole_hashes=True
        ),
        counts,
    )


def _count_ngrams(
    words: MappedFolder, shards: int, order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Counts]:
    vocabulary = HashTable(words.local_path(), "1", shards, width=2)
    for tokens in _tokenize_batches(batches, order):
        ids = tokens.ids_and_counts(vocabulary)[0][tokens.stream]
        yield Counts(
            [ids[tokens.at - lag] for lag in reversed(range(order))],
            [np.ones(len(tokens.at), np.uint8)],
        )


def _build_ngram_files(
    blocks: DataFrame, order: int, router: ShardRouter
) -> Iterator[DataFrame]:
    """Yield the shard files for ``order`` and all lower orders. Each order's shuffle is written once and read twice."""

    def build_shard_files(shard: pa.Table) -> pa.Table:
        ngrams = merge_blocks(shard, order)
        content = serialize_shard(hash_rows(ngrams.keys), ngrams.counts, router.shards)
        return _build_file_rows(
            order, shard["shard"][0].as_py(), content, ngrams.counts[0]
        )

    def count_lower_order(shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [router.blocks_of(_lower_order_counts(merge_blocks(shard, order)))]
        )

    grouped = router.gathered(blocks, keys=order)
    yield grouped.applyInArrow(build_shard_files, FILES_SCHEMA)
    if order > 1:
        yield from _build_ngram_files(
            grouped.applyInArrow(count_lower_order, BLOCKS_SCHEMA), order - 1, router
        )


def _lower_order_counts(ngrams: Counts) -> Counts:
    """Aggregate ``ngrams`` into partial counts for the next lower order, which has five counts per key.

    The first is the continuation count (distinct preceding words). The rest describe the key as a context: the number
    of distinct words that follow it 1, 2 and 3+ times, and the total count of the 3+ group.
    """
    is_observed = ngrams.counts[0] > 0
    keys = [key[is_observed] for key in ngrams.keys]
    count = ngrams.counts[0][is_observed]
    zeros = np.zeros(len(count), bool)
    ones = np.ones(len(count), bool)
    continuation_counts = Counts(keys[1:], [ones, zeros, zeros, zeros, zeros])
    context_counts = Counts(
        keys[:-1], [zeros, count == 1, count == 2, count > 2, count * (count > 2)]
    )
    return sum_by_key([sum_by_key([continuation_counts]), sum_by_key([context_counts])])


def _build_file_rows(
    table: int, shard: int, content: bytes, counts: np.ndarray
) -> pa.Table:
    stats = json.dumps(CountStats.of(counts)._asdict(), default=int).encode()
    return pa.table(
        {
            "name": [str(table), "tally"],
            "shard": np.int32([shard, table]),
            "content": [content, stats],
        }
    )


def _write_tables(files: DataFrame, folder: str, tables: int) -> tuple[CountStats, ...]:
    """Write the files for tables 1 to ``tables`` and return each table's statistics, summed across its shards."""
    spark, table_stats = files.sparkSession, {}
    write_files(files, folder)
    if (path := StoragePath(spark, folder) / "name=tally").exists():
        shard_stats = spark.read.json(
            str(path), ", ".join(f"`{name}` long" for name in CountStats._fields)
        )
        table_stats = {
            table: CountStats(*sums)
            for table, *sums in shard_stats.groupBy("shard")
            .sum(*CountStats._fields)
            .collect()
        }
    return tuple(table_stats.get(table, CountStats()) for table in range(1, tables + 1))


class _Scorer:
    """Per-task scorer backed by the model's memory-mapped arrays."""

    def __init__(self, model: LanguageModel, words: Path, ngrams: Path) -> None:
        self._model = model
        self._order = len(model.orders)
        self._vocabulary = HashTable(words, "1", model.word_shards, width=2)
        self._tables = [
            HashTable(
                ngrams, str(n), model.ngram_shards, width=1 if n == self._order else 5
            )
            for n in range(1, self._order + 1)
        ]

    def scores(self, texts: pa.Array) -> dict[str, np.ndarray]:
        tokens = _TokenBatch.of(texts, self._order)
        word_stats = self._model.words
        ids, counts = tokens.ids_and_counts(self._vocabulary)
        unigram_log_probs = np.log10(
            (counts + ADDITIVE_SMOOTHING)
            / (word_stats.total + ADDITIVE_SMOOTHING * (word_stats.distinct + 1))
        )
        indices = tokens.stream[tokens.at]
        n_tokens = np.bincount(tokens.owners)
        score = np.bincount(tokens.owners, np.log10(self._probabilities(tokens, ids)))
        return {
            "n_tokens": n_tokens,
            "n_known": np.bincount(tokens.owners, (counts > 0)[indices]).astype(
                np.int64
            ),
            "base_score": np.bincount(tokens.owners, unigram_log_probs[indices]),
            "score": score,
            "perplexity": 10 ** (-score / n_tokens),
        }

    def _probabilities(self, tokens: _TokenBatch, ids: np.ndarray) -> np.ndarray:
        """Interpolate token probabilities, starting from a uniform distribution over the vocabulary plus UNK."""
        probability = np.full(len(tokens.at), 1 / (self._model.words.distinct + 1))
        total, distinct, ones, twos, *_ = self._model.orders[0]
        context: Sequence = np.array(
            [ones, twos, distinct - ones - twos, total - ones - 2 * twos]
        )
        for stats, (count, *context_counts) in zip(
            self._model.orders, self._counts_by_order(tokens, ids)
        ):
            discounts = np.array([0, *stats.discounts()])
            n1, n2, n3_plus, n3_plus_total = context
            count = count[tokens.at]
            context_total = n1 + 2 * n2 + n3_plus_total
            backoff_mass = (
                discounts[1] * n1 + discounts[2] * n2 + discounts[3] * n3_plus
            )
            numerator = (
                count - discounts[np.minimum(count, 3)] + backoff_mass * probability
            )
            np.divide(
                numerator, context_total, out=probability, where=context_total > 0
            )
            context = [column[tokens.at - 1] for column in context_counts]
        return probability

    def _counts_by_order(
        self, tokens: _TokenBatch, ids: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each order, yield the counts of the n-gram ending at each stream position."""
        yield self._tables[0].look_up(hash_rows([ids])).take(tokens.stream, axis=1)
        token_ids = ids[tokens.stream]
        for order, table in enumerate(self._tables[1:], start=2):
            yield table.look_up(
                hash_rows([np.roll(token_ids, lag) for lag in reversed(range(order))])
            )
