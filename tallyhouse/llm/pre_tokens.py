"""Vectorised pre-tokenization of UTF-8 text batches. BPE merges never cross pre-token boundaries.

Both supported split patterns only test whether a character is a letter, a number or whitespace, so they are
applied as comparisons on an array of character classes instead of one regex match at a time.
"""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Regex, normalizers

from tallyhouse.llm.arrays import RaggedArray, run_start_mask, concat_ranges

OTHER, LETTER, NUMBER, SPACE = range(4)
_CLASS_PATTERNS = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}

# English contraction suffixes, which form one pre-token with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Characters from U+0300 onwards, which may combine with the preceding character.
_NON_LATIN = re.compile(r"[^\x00-˿]+")


def spaced_pre_tokens(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Split texts into runs of one character class, each including its leading space.

    Returns the bytes of the pre-tokens and the offset of each text's first pre-token.
    """
    data, (classes, is_lead_byte) = texts.values, _classify_bytes(texts.values)
    is_text_start = _text_start_mask(texts)
    is_token_start = run_start_mask(classes) | is_text_start[:-1]

    after_space = (
        np.flatnonzero(
            (classes[:-1] == SPACE) & is_token_start[1:] & ~is_text_start[1:-1]
        )
        + 1
    )
    last_space = after_space - 1
    for _ in range(3):
        last_space -= ~is_lead_byte[last_space]
    is_token_start[last_space] = True
    is_token_start[after_space[data[last_space] == ord(" ")]] = False

    _split_contractions(data, is_token_start, is_text_start)
    return _split_at_boundaries(texts, is_token_start)


def bare_pre_tokens(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Split texts into runs of letters, runs of punctuation or symbols, and single numerals, dropping whitespace.

    Returns the bytes of the pre-tokens and the offset of each text's first pre-token.
    """
    data, (classes, is_lead_byte) = texts.values, _classify_bytes(texts.values)
    is_text_start = _text_start_mask(texts)
    is_token_start = (
        run_start_mask(classes)
        | is_text_start[:-1]
        | (classes == NUMBER) & is_lead_byte
    )
    _split_contractions(data, is_token_start, is_text_start)
    non_space = classes != SPACE
    return _split_at_boundaries(
        RaggedArray.of(data[non_space], texts.sums(non_space)),
        is_token_start[non_space],
    )


def normalize_nfc_lowercase(text: str) -> str:
    """Apply NFC, then lowercase. Non-Latin text uses the tokenizers library, as Unicode versions differ there."""
    pieces, position = [], 0
    for match in _NON_LATIN.finditer(text):
        start = max(match.start() - 1, 0)
        composed = normalizers.NFC().normalize_str(text[start : match.end()])
        pieces += [
            text[position:start].lower(),
            normalizers.Lowercase().normalize_str(composed),
        ]
        position = match.end()
    return "".join([*pieces, text[position:].lower()])


def _classify_bytes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's character class and whether it is the first byte of its character."""
    classes = np.frombuffer(
        data.tobytes().translate(_classify_code_points(np.arange(256)).tobytes()),
        np.uint8,
    ).copy()
    multibyte_starts = np.flatnonzero(data >= 0xC0)
    widths = (
        2
        + (data[multibyte_starts] >= 0xE0).astype(np.int64)
        + (data[multibyte_starts] >= 0xF0)
    )
    code_points = data[multibyte_starts] & (0x7F >> widths)
    for offset in (1, 2, 3):
        incomplete = np.flatnonzero(widths > offset)
        code_points[incomplete] = (
            code_points[incomplete] << 6
            | data[multibyte_starts[incomplete] + offset] & 0x3F
        )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    classes[concat_ranges(multibyte_starts, widths)] = np.repeat(
        _classify_code_points(distinct)[inverse], widths
    )
    return classes, data & 0xC0 != 0x80


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify sorted code points with the regex engine of the tokenizers library."""
    characters = "".join(map(chr, code_points.tolist()))
    classes = np.full(len(code_points), OTHER, np.uint8)
    for char_class, pattern in _CLASS_PATTERNS.items():
        matched_chars = normalizers.Replace(Regex(f"[^{pattern}]"), "").normalize_str(
            characters
        )
        classes[np.searchsorted(code_points, [ord(char) for char in matched_chars])] = (
            char_class
        )
    return classes


def _text_start_mask(texts: RaggedArray) -> np.ndarray:
    is_text_start = np.zeros(len(texts.values) + 1, bool)
    is_text_start[texts.offsets] = True
    return is_text_start


def _split_contractions(
    data: np.ndarray, is_token_start: np.ndarray, is_text_start: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_token_start)
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_token_start[matches + 1] = False
        match_ends = matches + len(suffix) + 1
        is_token_start[match_ends[match_ends < len(data)]] = True


def _split_at_boundaries(
    texts: RaggedArray, is_token_start: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    starts = np.flatnonzero(is_token_start)
    return RaggedArray(
        texts.values, np.append(starts, len(is_token_start))
    ), np.searchsorted(starts, texts.offsets)
