"""Sequence packing matches a reference best-fit-decreasing implementation and preserves every token."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dinemart.llm.byte_level import ByteLevelTokenizer
from dinemart.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_pieces,
    tokenize_pieces,
)
from dinemart.llm.queries import BYTE_LEVEL_TOKENIZER, best_fit_packing, tokenizer_file
from dinemart.llm.words import CachingEncoder
from tests.comparing import assert_same_rows
from tests.llm.texts import awkward, make_df, make_edge_case_documents, make_prose

TOKENIZER_PATH = tokenizer_file(BYTE_LEVEL_TOKENIZER)


def reference_best_fit(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        if candidates := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)


def assert_best_fit(placements, capacity):
    """Assert that the (sequence_id, offset, length) placements are contiguous and match the reference bin loads."""
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    assert sorted(loads.values()) == reference_best_fit(
        [length for *_, length in placements], capacity
    )


def test_batched_runs_match_reference_best_fit():
    for seed in range(200):
        rng = random.Random(seed)
        capacity = rng.choice([1, 7, 16, 100])
        lengths = [
            rng.randint(1, rng.randint(1, capacity)) for _ in range(rng.randrange(150))
        ]
        placements = [
            (
                run.first_bin + i // run.per_bin,
                run.filled + i % run.per_bin * run.length,
                run.length,
            )
            for run in best_fit_decreasing(Counter(lengths), capacity)
            for i in range(run.pieces)
        ]
        assert Counter(length for *_, length in placements) == Counter(lengths)
        assert_best_fit(placements, capacity)


def test_packing_plan_stays_small_for_100_billion_pieces():
    rng = random.Random(0)
    counts = {length: rng.randrange(10**8) for length in range(1, 2049)}
    runs = list(best_fit_decreasing(counts, 2048))
    assert (
        sum(run.pieces for run in runs) == sum(counts.values()) and len(runs) < 20_000
    )


def test_token_ids_match_reference_tokenizer_when_cache_overflows():
    unicode_text = " ".join(f"a{chr(code)}1 {chr(code)} " for code in range(0x600))
    texts = [
        *map(awkward, range(3000)),
        make_prose(0, 3000),
        unicode_text,
        "x" * 50_000,
        " " * 50_000,
    ]
    encoder = CachingEncoder(
        ByteLevelTokenizer(TOKENIZER_PATH).encode_words, capacity=100
    )
    batches = (pa.array(texts).slice(start, 500) for start in range(0, len(texts), 500))
    actual = [ids for batch in batches for ids in encoder.encode(batch).to_pylist()]
    assert actual == [
        enc.ids
        for enc in Tokenizer.from_file(TOKENIZER_PATH).encode_batch(
            texts, add_special_tokens=False
        )
    ]


def test_cache_retains_short_words_and_skips_long_unspaced_text():
    encode_counts = Counter()

    def encode_code_points(words):
        encode_counts.update(words)
        return [list(map(ord, word)) for word in words]

    encoder = CachingEncoder(encode_code_points)
    bytes_before = pa.total_allocated_bytes()
    for i in range(200):
        text = f"{i}{'梦' * 5000} end"
        assert encoder.encode(pa.array([text])).values.to_numpy().tolist() == list(
            map(ord, text)
        )
    assert (
        encode_counts[" end"] == 1
        and pa.total_allocated_bytes() - bytes_before < 100_000
    )


def test_edge_case_documents_round_trip_through_packing(documents):
    tokenizer, expected = Tokenizer.from_file(TOKENIZER_PATH), []
    rows = [
        *make_edge_case_documents(),
        (90, " a" * 127),
        (91, " a" * 128),
        (92, " a" * 255),
    ]
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        starts = [0, *range((len(ids) - 1) % 128 + 1, len(ids), 128)]
        parts = enumerate(zip(starts, np.split(ids, starts[1:])))
        expected += [
            (doc_id, piece, start, len(part), part.tobytes())
            for piece, (start, part) in parts
        ]

    packed_df = pack_pieces(tokenize_pieces(documents(rows), TOKENIZER_PATH, 128), 128)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert_best_fit(packed_df.select("sequence_id", "offset", "length").collect(), 128)
    unpacked = [
        (doc_id, part.tobytes())
        for row in assemble_sequences(packed_df).collect()
        for doc_id, part in zip(
            row.doc_ids, np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        )
    ]
    assert_same_rows(unpacked, [(doc_id, ids) for doc_id, *_, ids in expected])


def test_packing_preserves_extra_columns_of_any_type(spark):
    pieces_df = make_df(
        spark, [(None, 0, 4)] * 2, "doc_id long, piece int, length long"
    )
    packed_df = pack_pieces(
        pieces_df.withColumn("row", F.create_map(F.lit("lang"), F.lit("en"))), 8
    )
    assert_same_rows(
        packed_df.select("row.lang", "sequence_id", "offset"),
        [("en", 0, 0), ("en", 0, 4)],
    )


def test_packing_report_matches_reference_best_fit(spark, small):
    assert_best_fit(
        best_fit_packing(spark, small)
        .select("sequence_id", "offset", "length")
        .collect(),
        2048,
    )


def test_handles_empty_input_and_rejects_invalid_input(spark, documents):
    assert pack_pieces(tokenize_pieces(documents([]), TOKENIZER_PATH)).isEmpty()
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(
            make_df(spark, [(1, 0, 9)], "doc_id long, piece int, length long"), 8
        )
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer(tokenizer_file("word_bpe_49k.json"))
