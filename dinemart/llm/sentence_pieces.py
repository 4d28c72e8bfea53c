"""Encode and decode text with a SentencePiece BPE model, using a table of the last token of each prefix.

BPE merges never cross a token boundary of the final encoding. A token sequence is therefore the encoding of its text
if and only if each adjacent pair is the encoding of that pair's text. It follows that each prefix has a unique last
token: of the tokens ending there, the one compatible with the last token of the preceding prefix. An Aho-Corasick
automaton finds the candidates in one pass, and the ids are then recovered by backtracking through the table.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from dinemart.llm.words import CachingEncoder
from dinemart.llm.workers import map_texts, prepare_workers

_SPACE_MARK = "▁"
_NO_MERGE_SCORE = -math.inf
_PAIR_CACHE_SIZE = 200_000
_INVALID_UTF8_BYTE = re.compile("[\udc80-\udcff]")

# Detects unsupported models: those that normalise characters or whitespace, or lack byte fallback.
_PROBE_TEXT = "  Unbelievably  ﬁne, Ａ 1234\tcafés\n\U000e0041 internationalisation "


def encode_texts(
    docs: DataFrame, model_path: str, add_bos: bool = True, add_eos: bool = True
) -> DataFrame:
    """Add the token ``ids`` of each full ``text``, exactly matching the output of the sentencepiece library.

    A null or empty text yields only the BOS and EOS ids. Rows are encoded independently without a shuffle, so null
    ids and duplicate rows need no special handling. An existing ``ids`` column is replaced.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(PieceEncoder(model_path))
    ids = map_texts(
        docs.sparkSession,
        "text",
        lambda texts: encoder.value.encode(texts, add_bos, add_eos),
        "array<int>",
    )
    return docs.withColumn("ids", ids)


def decode_ids(df: DataFrame, model_path: str) -> DataFrame:
    """Add the ``decoded`` text of each row's ``ids``, matching the output of the sentencepiece library.

    The text is null if the list is null or contains a null or out-of-vocabulary id. An existing ``decoded`` column
    is replaced.
    """
    prepare_workers(df.sparkSession)
    decoder = df.sparkSession.sparkContext.broadcast(PieceDecoder(model_path))

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            yield pa.array(
                (decoder.value.decode(ids.values) for ids in id_lists),
                pa.string(),
                size=len(id_lists),
            )

    return df.withColumn("decoded", decode_batches("ids"))


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode and decode in a single Python worker, which uses half the memory of chaining the two steps.

    Adds each text's ``packed_ids``, as little-endian 32-bit integers, and the text ``decoded`` from those ids.
    """
    codec = docs.sparkSession.sparkContext.broadcast(
        (PieceEncoder(model_path), PieceDecoder(model_path))
    )

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        encoder, decoder = codec.value
        id_lists = [ids.values for ids in encoder.encode(texts)]
        packed = pa.array(
            [ids.to_numpy().astype("<u4").tobytes() for ids in id_lists], pa.binary()
        )
        decoded = pa.array(map(decoder.decode, id_lists), pa.string())
        return pa.StructArray.from_arrays([packed, decoded], ["packed_ids", "decoded"])

    result = map_texts(
        docs.sparkSession,
        "text",
        encode_and_decode,
        "packed_ids binary, decoded string",
    ).alias("both")
    return (
        docs.drop("packed_ids", "decoded")
        .select(F.struct("*").alias("row"), result)
        .select("row.*", "both.*")
    )


class MergeState(NamedTuple):
    """One step in a token's merge sequence: its first and last symbols, and the score of the next merge."""

    first: str
    last: str
    next_score: float


class PrefixTable:
    """A BPE word encoder equivalent to repeatedly merging the highest-scoring adjacent pair, leftmost first on ties."""

    def __init__(
        self,
        ids: Mapping[str, int],
        scores: Mapping[str, float],
        byte_ids: Sequence[int],
    ) -> None:
        self._ids = ids
        self._scores = scores
        self._byte_ids = byte_ids
        self._stages: dict[str, list[MergeState]] = {}
        self._verdicts: dict[tuple[str, str], bool] = {}
        self._automaton = ahocorasick.Automaton()
        for piece in ids:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()

    def encode_words(self, words: list[str]) -> list[list[int]]:
        return [self._read_backwards(self.last_tokens(word)) for word in words]

    def last_tokens(self, word: str) -> list[str]:
        """Return the last token of each prefix, indexed by prefix length.

        Falls back to the last character when no longer token is compatible.
        """
        table, resolved_index = ["", *word], -1
        for index, piece in self._automaton.iter(word):
            if index != resolved_index and len(piece) > 1:
                pair = table[index + 1 - len(piece)], piece
                is_compatible = self._verdicts.get(pair)
                if is_compatible or is_compatible is None and self._judge(pair):
                    table[index + 1], resolved_index = piece, index
        return table

    def compatible(self, left: str, right: str) -> bool:
        """Check whether BPE produces ``right`` after the token ``left`` (possibly empty) without merging across them.

        Replays both tokens' merges in priority order, checking the pair of symbols at their boundary at each step.
        """
        left_states = self._stages_of(left)
        right_states = self._stages_of(right)
        if right_states[-1].first != right:
            return False
        i = j = 0
        while left:
            boundary_score = self._scores.get(
                left_states[i].last + right_states[j].first, _NO_MERGE_SCORE
            )
            if (
                boundary_score > left_states[i].next_score
                and boundary_score >= right_states[j].next_score
            ):
                return False
            if (
                left_states[i].next_score
                == right_states[j].next_score
                == _NO_MERGE_SCORE
            ):
                break
            i, j = (
                (i + 1, j)
                if left_states[i].next_score >= right_states[j].next_score
                else (i, j + 1)
            )
        return True

    def _judge(self, pair: tuple[str, str]) -> bool:
        if len(self._verdicts) >= _PAIR_CACHE_SIZE:
            self._verdicts.clear()
        is_compatible = self._verdicts[pair] = self.compatible(*pair)
        return is_compatible

    def _stages_of(self, piece: str) -> list[MergeState]:
        if piece not in self._stages:
            symbols, states = list(piece), []
            while symbols:
                scores = [
                    self._scores.get(a + b, _NO_MERGE_SCORE)
                    for a, b in pairwise(symbols)
                ]
                states.append(
                    MergeState(
                        symbols[0],
                        symbols[-1],
                        best_score := max(scores, default=_NO_MERGE_SCORE),
                    )
                )
                if best_score == _NO_MERGE_SCORE:
                    break
                merge_index = scores.index(best_score)
                symbols[merge_index : merge_index + 2] = [
                    symbols[merge_index] + symbols[merge_index + 1]
                ]
            self._stages[piece] = states
        return self._stages[piece]

    def _read_backwards(self, table: list[str]) -> list[int]:
        ids, end = [], len(table) - 1
        while end:
            piece = table[end]
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in reversed(piece.encode()))
            end -= len(piece)
        return ids[::-1]


class PieceEncoder:
    """An encoder for BPE models with byte fallback and no normalisation other than adding a leading space."""

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = (
            i
            for i in range(len(model))
            if not any(check(i) for check in special_token_checks)
        )
        ids = {model.id_to_piece(i).replace(_SPACE_MARK, " "): i for i in regular_ids}
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        table = PrefixTable(
            ids, {piece: model.get_score(i) for piece, i in ids.items()}, byte_ids
        )
        has_multiword_pieces = any(" " in piece.lstrip(" ") for piece in ids)
        if has_multiword_pieces or table.encode_words([f" {_PROBE_TEXT}"]) != [
            model.encode(_PROBE_TEXT)
        ]:
            raise ValueError(
                f"{path} is no BPE model of single words with byte fallback and no normalisation"
            )
        self._words = CachingEncoder(table.encode_words)
        self._begin_id = model.bos_id()
        self._end_id = model.eos_id()

    def encode(
        self, texts: pa.Array, add_bos: bool = True, add_eos: bool = True
    ) -> pa.ListArray:
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, _SPACE_MARK, " "), 0, 0, " "
        )
        encoded = self._words.encode(
            pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)
        )
        offsets = encoded.offsets.to_numpy()
        ids = encoded.values.to_numpy()
        offset_shifts = np.arange(len(offsets), dtype=offsets.dtype)
        if add_bos:
            offsets, ids = offsets + offset_shifts, np.insert(
                ids, offsets[:-1], self._begin_id
            )
        if add_eos:
            offsets, ids = offsets + offset_shifts, np.insert(
                ids, offsets[1:], self._end_id
            )
        return pa.ListArray.from_arrays(offsets, ids)


class PieceDecoder:
    """A decoder that skips control ids, strips the leading space and replaces each invalid UTF-8 byte with U+FFFD."""

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(len(model))]

        def piece_to_bytes(i: int, piece: str) -> bytes:
            if model.is_byte(i):
                return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
            is_special = model.is_control(i) or model.is_unknown(i)
            return (
                model.decode([i]) if is_special else piece.replace(_SPACE_MARK, " ")
            ).encode()

        self._surfaces = np.array(
            [piece_to_bytes(i, piece) for i, piece in enumerate(pieces)], object
        )
        self._is_control = np.array([model.is_control(i) for i in range(len(model))])
        self._opens_word = np.array([piece.startswith(_SPACE_MARK) for piece in pieces])

    def decode(self, id_list: pa.Array | None) -> str | None:
        if id_list is None or id_list.null_count:
            return None
        ids = id_list.to_numpy()
        if ((ids < 0) | (ids >= len(self._surfaces))).any():
            return None
        is_control = self._is_control[ids]
        piece_bytes = self._surfaces[ids].tolist()
        segments = pairwise([0, *np.flatnonzero(is_control).tolist(), len(ids)])
        text = "".join(
            _decode_utf8(b"".join(piece_bytes[start:end])) for start, end in segments
        )
        return text[1:] if text and self._opens_word[ids[is_control.argmin()]] else text


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _INVALID_UTF8_BYTE.sub(
            "\ufffd", content.decode(errors="surrogateescape")
        )
