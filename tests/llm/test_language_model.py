"""Tests that the persisted model's scores match an in-memory reference Kneser-Ney implementation."""

import math
from collections import Counter, defaultdict
from functools import cache
from zlib import crc32

import numpy as np
import pytest

from dinemart.llm.count_blocks import FAN_OUT_BITS, Counts, ShardRouter
from dinemart.llm.hash_arrays import (
    HashTable,
    group_by_shard,
    hash_rows,
    serialize_shard,
)
from dinemart.llm.language_model import FALLBACK_DISCOUNTS, LanguageModel
from dinemart.llm.queries import language_model_scores, read_corpus
from tests.comparing import assert_same_rows
from tests.llm.texts import make_edge_case_documents, make_prose


def tokenize(text):
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(token for text in texts for token in tokenize(text))
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            can_estimate = all(n[k] for k in (1, 2, 3, 4))
            estimates = [
                (
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    if can_estimate
                    else 0
                )
                for k in (1, 2, 3)
            ]
            self.discounts[length] = (
                0,
                *(estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS),
            )
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = cache(self.sums)

    def ngrams(self, text):
        padded = ["begin"] * (self.order - 1) + tokenize(text)
        return zip(*(padded[offset:] for offset in range(self.order)))

    def sums(self, context):
        counts = self.followers[context].values()
        return sum(counts), sum(
            self.discounts[len(context) + 1][min(count, 3)] for count in counts
        )

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        backoff_prob = self.probability(ngram[1:])
        count = self.followers[ngram[:-1]][ngram[-1]]
        total, discount_mass = self.sums(ngram[:-1])
        return (
            (
                count
                - self.discounts[len(ngram)][min(count, 3)]
                + discount_mass * backoff_prob
            )
            / total
            if total
            else backoff_prob
        )

    def scores(self, text):
        counts = [self.words[token] for token in tokenize(text)]
        total = self.words.total()
        base_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(self.words) + 1)))
            for count in counts
        )
        score = sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))
        return (
            len(counts),
            sum(map(bool, counts)),
            base_score,
            score,
            10 ** (-score / len(counts)),
        )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_edge_case_scores_match_reference_model(spark, documents, tmp_path, order):
    train_rows = make_edge_case_documents() + [(50, "la la " * 400)]
    rows = train_rows + [
        (60, make_prose(60, 500)),
        (61, "never seen before"),
        (62, "end begin LA"),
    ]
    reference = ReferenceModel([text for _, text in train_rows], order)
    LanguageModel.fit(
        documents(train_rows), str(tmp_path / "model"), order, tokens_per_shard=5000
    )
    scores = LanguageModel.load(spark, str(tmp_path / "model")).score(documents(rows))
    assert_same_rows(
        scores, [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    )


def test_multi_step_shard_routing_matches_reference_model(documents):
    rows = make_edge_case_documents()
    model = LanguageModel.fit(
        documents(rows[:-1]), tokens_per_shard=5000, fan_out_bits=1
    )
    assert ShardRouter(model.ngram_shards, fan_out_bits=1).open_bits == [2, 1, 0]
    reference = ReferenceModel([text for _, text in rows[:-1]], 3)
    assert_same_rows(
        model.score(documents(rows)),
        [(doc_id, *reference.scores(text)) for doc_id, text in rows],
    )


@pytest.mark.parametrize(
    ("shards", "steps"), [(1, 1), (8192, 1), (8193, 2), (16_000_000, 2)]
)
def test_fan_out_is_bounded_for_any_shard_count(shards, steps):
    router = ShardRouter(shards)
    keys = np.arange(100_000, dtype=np.uint32)
    assert (
        len(router.blocks_of(Counts([keys], [np.ones_like(keys)]))) <= 2**FAN_OUT_BITS
    )
    assert len(router.open_bits) == steps


def test_reference_probabilities_sum_to_one_for_any_context():
    reference = ReferenceModel([make_prose(n, 300) for n in range(10)], 3)
    for context in [
        ("begin", "begin"),
        tuple(tokenize(make_prose(0, 2))[:2]),
        ("un", "seen"),
    ]:
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.words, "unknown"]
        ) == pytest.approx(1)


def test_report_excludes_held_out_fold_from_training(spark, small):
    texts = read_corpus(spark, small).select("doc_id", "text").collect()
    docs = [
        (doc_id, crc32(str(doc_id).encode()) % 10 == 0, text) for doc_id, text in texts
    ]
    reference = ReferenceModel([text for _, held_out, text in docs if not held_out], 3)
    columns = [
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
        "perplexity",
    ]
    expected = [
        (doc_id, held_out, reference.words.total(), *reference.scores(text))
        for doc_id, held_out, text in docs
    ]
    assert_same_rows(language_model_scores(spark, small).select(columns), expected)


def test_model_on_remote_file_system_is_copied_to_executors(spark, documents, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.remote.link./models", tmp_path.as_uri()
    )
    model = LanguageModel.fit(
        documents([(1, make_prose(1, 50))]), "viewfs://remote/models/m"
    )
    scores = model.score(documents([(2, "th er")]))
    assert_same_rows(
        scores, [(2, *ReferenceModel([make_prose(1, 50)], 3).scores("th er"))]
    )


def test_fit_and_score_handle_empty_input(documents):
    model = LanguageModel.fit(documents([]))
    assert_same_rows(
        model.score(documents([(1, "two words"), (2, None)])),
        [(1, 3, 0, 0, 0, 1), (2, 1, 0, 0, 0, 1)],
    )
    assert model.score(documents([])).isEmpty()


def test_hash_table_returns_common_and_rare_counts_and_zero_for_missing_keys(tmp_path):
    keys = np.arange(60_000)
    hashes = hash_rows([keys])
    counts = np.where(keys % 7, 1, keys * 10**9 + 2) * (keys < 30_000)
    for shard, indices in group_by_shard(hashes[:30_000], 3):
        (folder := tmp_path / "name=t" / f"shard={shard}").mkdir(parents=True)
        (folder / "part-0").write_bytes(
            serialize_shard(hashes[indices], [counts[indices]], 3)
        )
    assert (HashTable(tmp_path, "t", 3, width=1).look_up(hashes)[0] == counts).all()
