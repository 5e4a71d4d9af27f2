"""Tokenize batches of texts into words and word shingles."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.arrays import RaggedArray, pair_hash, concat_ranges


@dataclass(frozen=True)
class TokenizedWords:
    """Dictionary-encoded words. Each row of ``texts`` holds one text's indices into the vocabulary ``distinct``."""

    distinct: pa.Array
    texts: RaggedArray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedWords:
        """Lowercase A-Z and split on ASCII whitespace. A null text has no words."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        encoded = tokens.flatten().dictionary_encode()
        token_ids = RaggedArray.of(
            encoded.indices.to_numpy(), pc.list_value_length(tokens).to_numpy()
        )
        empty_token_id = pc.index(encoded.dictionary, "").as_py()
        return cls(
            encoded.dictionary, token_ids.filter(token_ids.values != empty_token_id)
        )

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash for each word, stable across batches."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        return RaggedArray(hashes.view(np.int64)[self.texts.values], self.texts.offsets)

    def shingle_hashes(self, width: int) -> RaggedArray:
        """Return each text's set of shingles as 64-bit hashes."""
        return _shingle_sets(self.hashes(), width, pair_hash)

    def shingle_numbers(self, width: int) -> RaggedArray:
        """Return each text's set of shingles as small integer IDs, collision-free but valid only within this batch."""
        return _shingle_sets(
            RaggedArray(self.texts.values.astype(np.int64) + 1, self.texts.offsets),
            width,
            _dictionary_encode_pairs,
        )


def _shingle_sets(
    words: RaggedArray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> RaggedArray:
    """Build each text's set of shingles. Non-empty texts shorter than ``width`` are zero-padded to one shingle."""
    lengths = words.lengths
    pad_lengths = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    words = RaggedArray.of(
        np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0),
        lengths + pad_lengths,
    )
    shingles = words.values
    for shift in range(1, width):
        shingles = combine(shingles[:-1], words.values[shift:])
    counts = np.maximum(words.lengths - width + 1, 0)
    return RaggedArray.of(
        shingles[concat_ranges(words.offsets[:-1], counts)], counts
    ).as_sets()


def _dictionary_encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (
        pa.array(first << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
