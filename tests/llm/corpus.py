"""Small test corpora. All text generated here is synthetic."""

from __future__ import annotations

import random

import duckdb

from tallyhouse.llm.vocabulary import resolve_tokenizer_path

# Column names that the operators use internally or add to their output.
CLASHING_COLUMNS = (
    "block bytes chunk component_id content copy copy_id count digest draw group keep_id key key_0 label leads length "
    "offset part payload piece pivot row score size start text_sha256 toxic"
).split()

# Pre-tokenization edge cases: contractions, unusual whitespace, casing, Unicode composition and special tokens.
TEXT_FRAGMENTS = [
    *[
        "a",
        "aa",
        "the",
        "'s",
        "'",
        "'ll",
        "'re",
        "'S",
        "!",
        "..",
        "=",
        "1",
        "²",
        "٣",
        "漢",
        "😀",
        "ß",
        "İ",
        "Σ",
        "ΑΣ",
    ],
    *[" ", "  ", "\n", "\t", "\xa0", "　", "\x85", "\x1c", "\x00", "​", "᠎"],
    *["\xe9", "é", "̸", "가", "Ɤ", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
]


def byte_tokenizer() -> str:
    return resolve_tokenizer_path("byte_bpe_50k.json")


def word_tokenizer() -> str:
    return resolve_tokenizer_path("word_bpe_49k.json")


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *(f"'extra' as `{name}`" for name in [*CLASHING_COLUMNS, "a.b"])
    )


def documents(spark, rows, num_partitions: int = 3):
    """Create a DataFrame of ``(doc_id, text)`` rows, plus columns whose names collide with the operators' own."""
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
            num_partitions
        )
    )


def random_words(seed: int, num_words: int, vocab_size: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def edge_case_texts(count: int = 2000) -> list[str | None]:
    rng = random.Random(1)
    mixed_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(count)
    ]
    long_texts = [
        "a" * 20_001,
        "".join(rng.choices("abcdefgh", k=20_000)),
        " " * 5000,
        " ".join(random_words(1, 200_000)),
    ]
    return [None, "", *mixed_texts, *long_texts]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "pages", "embeddings", "labels"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection
