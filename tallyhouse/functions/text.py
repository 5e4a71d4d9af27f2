"""Tokenize text into runs of Han characters and runs of other letters and digits."""

import string
from collections.abc import Sequence

_HAN = r"\x{4E00}-\x{9FFF}"
_TOKEN_PATTERN = rf"[{_HAN}]+|[\p{{L}}\p{{N}}&&[^{_HAN}]]+"

# Measure words and units that form a single token with the preceding number.
_HAN_UNITS = "公斤 千克 毫升 厘米 毫米 英寸 克 斤 升 米 寸 元 个 件 只 双 套 台 盒 瓶 包 袋 箱".split()
_WORD_CHAR = rf"[\p{{L}}\p{{N}}\p{{M}}&&[^{_HAN}]]"
_NUMBER = r"(?:\d{1,3}+(?:,\d{3}(?!\d))++|\d++)(?:\.\d++)?"

_HALF_WIDTH = string.ascii_letters + string.digits + "."
_FULL_WIDTH = "".join(
    chr(ord(character) + ord("ａ") - ord("a")) for character in _HALF_WIDTH
)


def runs(text: str) -> str:
    """Return SQL that lowercases and tokenizes the text. Non-alphanumeric characters act as delimiters."""
    return f"regexp_extract_all(lower({text}), r'{_TOKEN_PATTERN}', 0)"


def tokenize_with_quantities(text: str, units: Sequence[str] = _HAN_UNITS) -> str:
    """Tokenize like ``runs``, but normalize full-width forms, keep accents in words and attach units to numbers."""
    unit_pattern = "|".join([*sorted(units, key=len, reverse=True), f"{_WORD_CHAR}*"])
    pattern = rf"{_NUMBER}(?:{unit_pattern})|[{_HAN}]+|[\p{{L}}\p{{N}}]{_WORD_CHAR}*"
    return f"regexp_extract_all(lower(translate({text}, '{_FULL_WIDTH}', '{_HALF_WIDTH}')), r'{pattern}', 0)"


def is_han(token: str) -> str:
    """Return SQL that checks whether a token is Han, based on its first character."""
    return f"ascii({token}) between {0x4E00} and {0x9FFF}"


def is_han_word(word: str) -> str:
    """Return SQL that checks whether a string is non-empty and contains only Han characters."""
    return rf"{word} rlike r'^[{_HAN}]+\z'"


def terms(text: str) -> str:
    """Return SQL that extracts text features: words and Han character bigrams, which need no dictionary."""
    han_bigrams = "regexp_extract_all(run, '(?=(..))', 1)"
    return f"flatten(transform({runs(text)}, run -> if({is_han('run')} and length(run) > 1, {han_bigrams}, array(run))))"


def fingerprint(value: str) -> str:
    """Return SQL for a SHA-256 digest truncated to 128 bits, used in place of the full text in shuffles and state."""
    return f"unhex(left(sha2({value}, 256), 32))"
