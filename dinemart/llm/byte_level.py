"""Byte-level BPE encoding with a tokenizer loaded from a ``tokenizers`` file."""

from __future__ import annotations

import json
import re

from tiktoken import Encoding
from tokenizers import Tokenizer

# The byte-level pre-tokenization pattern, and the bytes that map to their own code points in tokenizer files.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = dict(
    enumerate((byte for byte in range(0x100) if byte not in _PRINTABLE), start=0x100)
)


class ByteLevelTokenizer:
    """Encodes words exactly as the ``tokenizers`` library does, without adding special tokens.

    Short words in European alphabets are encoded by tiktoken with the same vocabulary, which is four times
    faster. The results match as long as ids follow merge order and every token encodes to itself.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        if (
            config["normalizer"]
            or not pre_tokenizer.get("use_regex")
            or pre_tokenizer.get("add_prefix_space")
        ):
            raise ValueError(
                f"{path} is no byte-level tokenizer that splits unchanged text into words"
            )

        merged_tokens = ["".join(pair) for pair in model["merges"]]
        ids = [model["vocab"][token] for token in merged_tokens]
        if ids != sorted(set(ids)) or any(
            len(self._tokenizer.model.tokenize(token)) > 1 for token in merged_tokens
        ):
            raise ValueError(
                f"the tokens of {path} are not numbered in the order in which merging builds them"
            )
        tokens = [token for token in model["vocab"] if len(token) == 1] + merged_tokens
        ranks = {
            token.translate(_CODEPOINT_TO_BYTE).encode("latin-1"): model["vocab"][token]
            for token in tokens
        }
        self._merger = Encoding(
            path, pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        special_first_chars = re.escape(
            "".join(token["content"][0] for token in config["added_tokens"])
        )
        self._plain = re.compile(f"[^{special_first_chars}Ԁ-\U0010ffff]{{1,64}}")

    def encode_words(self, words: list[str]) -> list[list[int]]:
        can_use_tiktoken = self._plain.fullmatch
        tiktoken_encode = self._merger.encode_ordinary
        return [
            (
                tiktoken_encode(word)
                if can_use_tiktoken(word)
                else self._tokenizer.encode(word, add_special_tokens=False).ids
            )
            for word in words
        ]
