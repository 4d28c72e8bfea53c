"""Tests that MinHash gives an unbiased estimate of shingle Jaccard similarity for both short and long texts."""

import re
from statistics import mean

import pytest
from pyspark.sql import functions as F

from dinemart.llm.minhash import MinHash, fingerprint_hex
from tests.llm.texts import make_df, make_edge_case_documents, make_prose


def jaccard(left, right):
    a, b = (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in (left.split(), right.split())
    )
    return len(a & b) / len(a | b)


def compute_estimation_errors(spark, minhash, pairs):
    pairs_df = make_df(spark, pairs, "a string, b string")
    fingerprints = pairs_df.withColumns(
        {f"of_{name}": minhash.fingerprint(F.col(name)) for name in "ab"}
    )
    estimates = fingerprints.select(
        "a", "b", minhash.likeness(F.col("of_a"), F.col("of_b"))
    ).collect()
    return [estimate - jaccard(a, b) for a, b, estimate in estimates]


@pytest.mark.parametrize(
    ("scheme", "words"),
    [(MinHash(), 8), (MinHash(), 60), (MinHash(), 2000), (MinHash(512, 1), 60)],
)
def test_estimates_are_accurate_and_unbiased(spark, scheme, words):
    pairs = [
        (
            make_prose(n, words),
            f"{make_prose(n, words)} {make_prose(-n, 1 + words * (n % 10) // 10)}",
        )
        for n in range(1, 61)
    ]
    errors = compute_estimation_errors(spark, scheme, pairs)
    assert abs(mean(errors)) < 0.02 and max(map(abs, errors)) < 0.2


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    assert (
        max(
            compute_estimation_errors(
                spark, MinHash(), [(f"left {n}", f"right {n}") for n in range(100)]
            )
        )
        < 0.08
    )


def test_edge_case_fingerprints_match_iff_tokens_match(documents, plan_of):
    result = MinHash().add_fingerprints(
        documents([*make_edge_case_documents(), (99, "TWO words")])
    )
    rows = result.select("text", fingerprint_hex(F.col("fingerprint"))).collect()
    pairs = {
        (tuple(re.findall(r"(?a)\S+", (text or "").lower())), fingerprint)
        for text, fingerprint in rows
    }
    assert len(rows) == len(make_edge_case_documents()) + 1
    assert (
        len(pairs)
        == len({tokens for tokens, _ in pairs})
        == len({fingerprint for _, fingerprint in pairs})
    )
    assert all(re.fullmatch("[0-9a-f]{256}", fingerprint) for _, fingerprint in pairs)
    assert not re.search("Python|Arrow|Exchange", plan_of(result))
    assert MinHash().add_fingerprints(documents([])).isEmpty()


def test_rejects_bin_count_that_cannot_be_bit_packed():
    with pytest.raises(ValueError):
        MinHash(bins=100)
