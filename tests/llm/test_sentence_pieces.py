"""Prefix-table encoding and decoding match the sentencepiece library exactly."""

import random
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from dinemart.llm.queries import (
    SENTENCE_PIECE_MODEL,
    read_corpus,
    sentence_piece_round_trip,
    tokenizer_file,
)
from dinemart.llm.sentence_pieces import (
    PieceDecoder,
    PieceEncoder,
    PrefixTable,
    decode_ids,
    encode_texts,
    round_trip,
)
from tests.comparing import assert_same_rows
from tests.llm.texts import awkward, make_df, make_edge_case_documents

MODEL_PATH = tokenizer_file(SENTENCE_PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(
    model_file=MODEL_PATH, add_bos=True, add_eos=True
)


def test_encoding_matches_sentencepiece_on_edge_case_texts():
    rng = random.Random(0)
    concatenated = [
        "".join(
            REFERENCE_TOKENIZER.id_to_piece(
                rng.choices(range(259, len(REFERENCE_TOKENIZER)), k=4)
            )
        )
        for _ in range(5000)
    ]
    repeated_chars = [
        f"{affix}{char * n}{affix}"
        for n in range(70)
        for char in " =a"
        for affix in ("", "b")
    ]
    texts = [*map(awkward, range(3000)), *concatenated, *repeated_chars]
    assert PieceEncoder(MODEL_PATH).encode(
        pa.array(texts)
    ).to_pylist() == REFERENCE_TOKENIZER.encode(texts)


def test_prefix_table_matches_naive_bpe_with_tied_scores():
    for seed in range(200):
        rng = random.Random(seed)
        pieces = sorted(
            {
                "a",
                "b",
                *("".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(14)),
            }
        )
        scores = {piece: float(rng.randrange(4)) for piece in pieces}
        symbols = rng.choices("ab", k=40)
        table = PrefixTable({piece: i for i, piece in enumerate(pieces)}, scores, [])
        (actual_ids,) = table.encode_words(["".join(symbols)])
        while merges := [
            (-scores[a + b], pos)
            for pos, (a, b) in enumerate(pairwise(symbols))
            if a + b in scores
        ]:
            _, pos = min(merges)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        assert [pieces[i] for i in actual_ids] == symbols


def test_decoding_matches_sentencepiece_on_random_ids():
    rng = random.Random(1)
    decoder = PieceDecoder(MODEL_PATH)
    candidate_ids = [0, 1, 2, 35, 259, 272, 28705, *range(3 + 0x80, 3 + 0xF5, 4)]
    for ids in (rng.choices(candidate_ids, k=rng.randrange(8)) for _ in range(5000)):
        assert decoder.decode(pa.array(ids, pa.int32())) == REFERENCE_TOKENIZER.decode(
            ids
        )


def test_round_trip_handles_edge_case_rows(spark, documents):
    rows = make_edge_case_documents()
    encoded = [
        (doc_id, REFERENCE_TOKENIZER.encode(text or "")) for doc_id, text in rows
    ]
    result_df = decode_ids(
        encode_texts(documents(rows), MODEL_PATH), MODEL_PATH
    ).select("doc_id", "ids", "decoded")
    assert_same_rows(
        result_df,
        [(doc_id, ids, REFERENCE_TOKENIZER.decode(ids)) for doc_id, ids in encoded],
    )
    assert decode_ids(encode_texts(documents([]), MODEL_PATH), MODEL_PATH).isEmpty()
    edge_case_df = make_df(
        spark, [(None,), ([5, None],), ([-1],), ([32_000],), ([],)], "ids array<int>"
    )
    assert_same_rows(
        decode_ids(edge_case_df, MODEL_PATH).select("decoded"), [(None,)] * 4 + [("",)]
    )


def test_round_trip_handles_arbitrary_column_names(documents):
    docs_df = documents([(1, "a b")]).withColumnsRenamed(
        {"key": "a.b`c", "label": "decoded"}
    )
    row = round_trip(docs_df, MODEL_PATH).first()
    assert (row["a.b`c"], row["row"], row["decoded"]) == ("extra", "extra", "a b")


def test_report_digests_match_sentencepiece(spark, small):
    def make_expected_row(doc):
        ids = REFERENCE_TOKENIZER.encode(doc.text)
        payloads = np.array(ids, "<u4"), REFERENCE_TOKENIZER.decode(ids).encode()
        return (
            doc.doc_id,
            len(ids),
            *(sha256(payload).hexdigest() for payload in payloads),
        )

    assert_same_rows(
        sentence_piece_round_trip(spark, small),
        map(make_expected_row, read_corpus(spark, small).collect()),
    )
