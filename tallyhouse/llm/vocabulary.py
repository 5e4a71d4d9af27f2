"""Byte-level BPE vocabularies, loaded from the ``tokenizers`` library's JSON files."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyhouse.llm.arrays import RaggedArray, lengths_to_offsets
from tallyhouse.llm.pre_tokens import (
    bare_pre_tokens,
    normalize_nfc_lowercase,
    spaced_pre_tokens,
)

NO_MERGE = np.iinfo(np.int32).max

# Normalizer and pre-tokenizer steps of the two supported tokenizer types, as they appear in the JSON file.
_BYTE_LEVEL_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_NORMALIZING_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts: each row indexes into ``pieces``, the token ids of each distinct pre-token."""

    texts: RaggedArray
    pieces: RaggedArray

    def counts(self) -> np.ndarray:
        return self.texts.sums(self.pieces.lengths[self.texts.values])

    def ids(self) -> RaggedArray:
        pieces = self.pieces.take(self.texts.values)
        return RaggedArray(pieces.values, pieces.offsets[self.texts.offsets])


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's lookup tables. Their size is fixed by the tokenizer file, so they are safe to broadcast.

    Attributes:
        bare: whether text is lowercased and its whitespace removed.
        byte_ids: the token id of each byte; ``last_byte_ids`` is the equivalent for the last byte of a pre-token.
        pairs: merge pairs packed as ``left << 32 | right``, in rank order; ``merged`` holds the resulting token ids.
        special_ids: the ids of special tokens, which encode as a single token wherever they occur.
        spellings: the bytes that each token decodes to; decoded tokens are joined with ``separator``.
    """

    bare: bool
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    special_ids: dict[str, int]
    spellings: pa.Array
    separator: bytes

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a tokenizer file. Unsupported options raise ``ValueError`` instead of being approximated."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if unsupported := _find_unsupported_features(spec):
            raise ValueError(f"{path}: unsupported {', '.join(unsupported)}")
        model = spec["model"]
        byte_chars = _bytes_to_unicode()
        ids = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}

        id_to_bytes = {
            token_id: token.encode() for token, token_id in (ids | special_ids).items()
        }
        if spec["decoder"]:
            byte_decoder = {ord(char): byte for byte, char in enumerate(byte_chars)}
            id_to_bytes |= {
                ids[token]: token.translate(byte_decoder).encode("latin-1")
                for token in ids.keys() - special_ids
            }
        return cls(
            bare=_get_preprocessing_steps(spec) == _NORMALIZING_STEPS,
            byte_ids=np.array([ids[char] for char in byte_chars], np.int32),
            last_byte_ids=np.array(
                [ids[char + word_suffix] for char in byte_chars], np.int32
            ),
            pairs=pd.Index(
                [ids[left] << 32 | ids[right] for left, right in merges], np.int64
            ),
            merged=np.array([ids[left + right] for left, right in merges], np.int32),
            special_ids=special_ids,
            spellings=pa.array(
                [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
                pa.binary(),
            ),
            separator=b"" if spec["decoder"] else b" ",
        )

    @property
    def merges_ascend(self) -> bool:
        """Whether every merge ranks after all merges that produce its two inputs, as in a trained vocabulary."""
        ranks = np.arange(len(self.merged))
        pairs = self.pairs.to_numpy()
        token_ranks = np.full(len(self.spellings), -1)
        np.maximum.at(token_ranks, self.merged, ranks)
        return bool(
            (
                np.maximum(token_ranks[pairs >> 32], token_ranks[pairs & 0xFFFFFFFF])
                < ranks
            ).all()
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``NO_MERGE`` if the pair cannot be merged."""
        return (
            self.pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(np.int32)
            & NO_MERGE
        )

    def tokenize(
        self,
        texts: pa.Array,
        merge_fn: Callable[[RaggedArray, Vocabulary], RaggedArray],
    ) -> TokenizedTexts:
        """Split texts into special tokens and pre-tokens, encoding each distinct pre-token once with ``merge_fn``."""
        segments, special_ids, segment_counts = self._around_specials(texts.to_pylist())
        if self.bare:
            segments = [normalize_nfc_lowercase(segment) for segment in segments]
        pre_tokenize = bare_pre_tokens if self.bare else spaced_pre_tokens
        pre_tokens, segment_offsets = pre_tokenize(
            RaggedArray.of_bytes(pa.array(segments, pa.large_string()))
        )
        encoded = pre_tokens.to_binary().dictionary_encode()
        pieces = merge_fn(self._symbols(RaggedArray.of_bytes(encoded.dictionary)), self)

        # Each special token becomes an extra piece; one precedes every segment except the first of its text.
        first_segments = lengths_to_offsets(segment_counts)
        special_offsets = np.delete(segment_offsets, first_segments)
        indices = np.insert(
            encoded.indices.to_numpy(),
            special_offsets,
            len(pieces) + np.arange(len(special_ids)),
        )
        text_offsets = (
            segment_offsets[first_segments]
            + first_segments
            - np.arange(len(first_segments))
        )
        lengths = np.concatenate([pieces.lengths, np.ones_like(special_ids)])
        return TokenizedTexts(
            RaggedArray(indices, text_offsets),
            RaggedArray.of(np.concatenate([pieces.values, special_ids]), lengths),
        )

    def _around_specials(
        self, texts: list[str]
    ) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Split on special tokens; return the text segments, the special token ids and the segment count per text."""
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        split_texts = [special_pattern.split(text) for text in texts]
        return (
            [segment for parts in split_texts for segment in parts[::2]],
            np.array(
                [
                    self.special_ids[token]
                    for parts in split_texts
                    for token in parts[1::2]
                ],
                np.int32,
            ),
            np.array([len(parts) // 2 + 1 for parts in split_texts], np.int64),
        )

    def _symbols(self, pre_tokens: RaggedArray) -> RaggedArray:
        symbols = self.byte_ids[pre_tokens.values]
        last_idx = pre_tokens.offsets[1:] - 1
        symbols[last_idx] = self.last_byte_ids[pre_tokens.values[last_idx]]
        return RaggedArray(symbols, pre_tokens.offsets)


def _get_preprocessing_steps(spec: dict) -> list[dict]:
    steps = []
    for section, sequence_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if spec[section]:
            steps += spec[section].get(sequence_key, [spec[section]])
    return [
        {option: value for option, value in step.items() if option != "trim_offsets"}
        for step in steps
    ]


def _find_unsupported_features(spec: dict) -> list[str]:
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    matching_options = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if spec["normalizer"] else []),
    ]
    checks = {
        "model type": model["type"] != "BPE",
        "model options": any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ),
        "normalizer or pre-tokenizer": _get_preprocessing_steps(spec)
        not in (_BYTE_LEVEL_STEPS, _NORMALIZING_STEPS),
        "decoder": spec["decoder"] and spec["decoder"]["type"] != "ByteLevel",
        "options of added tokens": any(
            token[name] for token in added_tokens for name in matching_options
        ),
    }
    return [feature for feature, is_unsupported in checks.items() if is_unsupported]


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: Latin-1 if visible, otherwise the next code point from U+0100."""
    code_points = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != ord(" ") else next(code_points))
        for byte in range(256)
    ]
