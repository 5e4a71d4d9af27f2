"""Encode text to BPE token ids and decode it back. Neither operation requires a shuffle."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tallyhouse.llm.arrays import RaggedArray, bounded_slices, text_slices
from tallyhouse.llm.segment_trees import merge_by_segment_trees
from tallyhouse.llm.steps import PortableBroadcast, sanitize_text
from tallyhouse.llm.vocabulary import Vocabulary

_SLICE_TOKENS = 1 << 20


def encode(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Add an ``ids`` column of token ids for each full text, matching ``tokenizers`` with no special tokens added.

    Pairs of equal rank merge leftmost first. Special token strings in the text map to their token ids. Null and
    empty texts yield an empty array. All rows, including duplicates, and all columns are preserved; an existing
    ``ids`` column is overwritten.
    """
    vocabulary = PortableBroadcast(docs.sparkSession, Vocabulary.load(tokenizer_path))

    @arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        tokenized = (
            vocabulary.value.tokenize(texts[rows], merge_by_segment_trees)
            for rows in text_slices(texts)
        )
        return pa.concat_arrays([batch.ids().to_arrow() for batch in tokenized])

    # Mark the UDF nondeterministic so it runs once instead of being inlined into every expression that reads the ids.
    return docs.withColumn(
        "ids", token_ids.asNondeterministic()(sanitize_text(text_col))
    )


def decode(df: DataFrame, tokenizer_path: str, ids_col: str = "ids") -> DataFrame:
    """Add a ``decoded`` column with the text of each id array, matching ``tokenizers`` with special tokens included.

    A tokenizer without a decoder yields space-separated token strings. Null and empty arrays yield an empty string,
    null and unknown ids are skipped, and invalid UTF-8 bytes become U+FFFD. All rows and columns are preserved;
    an existing ``decoded`` column is overwritten.
    """
    vocabulary = PortableBroadcast(df.sparkSession, Vocabulary.load(tokenizer_path))

    @arrow_udf("binary")
    def token_bytes(lists: pa.Array) -> pa.Array:
        slices = bounded_slices(
            pc.list_value_length(lists).fill_null(0).to_numpy(), _SLICE_TOKENS
        )
        return pa.concat_arrays(
            [
                _decode_tokens(RaggedArray.of_lists(lists[rows], -1), vocabulary.value)
                for rows in slices
            ]
        )

    return df.withColumn(
        "decoded", make_valid_utf8(token_bytes(ids_col).cast("string"))
    )


def _decode_tokens(ids: RaggedArray, vocabulary: Vocabulary) -> pa.Array:
    ids = ids.filter((ids.values >= 0) & (ids.values < len(vocabulary.spellings)))
    ids = ids.filter(
        vocabulary.spellings.is_valid().to_numpy(zero_copy_only=False)[ids.values]
    )
    tokens = pa.ListArray.from_arrays(
        pa.array(ids.offsets, pa.int32()), vocabulary.spellings.take(ids.values)
    )
    return pc.binary_join(tokens, vocabulary.separator)
