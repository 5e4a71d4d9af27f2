"""A probabilistic suffix tree over words (Ron, Singer and Tishby, "The power of amnesia", 1996).

A state is a word context with a next-token distribution; its parent is the same context without the first word. A
token is predicted by the longest suffix of its history that is a state. The tree is stored in DataFrames that grow
with the corpus, so it is built level by level in Spark and never collected or broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.llm.key_filter import KeyFilter
from tallyhouse.llm.steps import stacked, checkpoint_step, sanitize_text
from tallyhouse.llm.word_grams import (
    NO_DICTIONARY_OPTIONS,
    count_ngrams,
    sum_weights,
    tokenize_chunks,
)
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.session import with_defaults
from tallyhouse.sinks.tables import short_lived_scratch


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Pruning and smoothing parameters for a suffix tree.

    Smoothing uses absolute discounting: a token seen at least ``min_count`` times after a context has ``discount``
    subtracted from its count. All other tokens share the remaining probability mass in proportion to the parent's
    distribution. The root uses add-one smoothing.

    Attributes:
        depth: maximum context length in words.
        min_divergence: a context is kept if its count times the Kullback-Leibler divergence of its distribution
            from its parent's, in nats, is at least this value per next token that reaches ``min_count``. A pruned
            context backs off to its parent, and its descendants may still be kept.
    """

    depth: int = 3
    min_count: int = 5
    discount: float = 0.9
    min_divergence: float = 1.5

    def __post_init__(self) -> None:
        if self.depth < 1 or not 0 < self.discount < self.min_count:
            raise ValueError(
                "depth must be positive, and discount between 0 and min_count"
            )


@dataclass(frozen=True)
class SuffixTree:
    """A trained suffix tree. Contexts and n-grams are identified by 64-bit keys.

    Attributes:
        states: ``context``, ``depth``, ``total``, ``followers``, ``divergence`` and ``backoff`` of each state.
        weights: for each ``key``, its ``count`` if it is a unigram, and the ``weight`` that each occurrence adds to
            a text's log10 probability. Each state's weights replace its parent's prediction with its own, so the
            sum along the path telescopes to the prediction of the longest state.
    """

    depth: int
    train_tokens: int
    distinct_tokens: int
    states: DataFrame
    weights: DataFrame


def train_suffix_tree(
    docs: DataFrame, config: SuffixTreeConfig = SuffixTreeConfig(), text: str = "text"
) -> SuffixTree:
    """Train a suffix tree on the full text of every document.

    Texts are split on ASCII whitespace, A-Z is lowercased and an end token is appended; a null or empty text has
    only the end token. Every row is counted, including duplicates, and other columns are ignored. Empty input
    produces a root-only tree with an empty vocabulary.
    """
    texts_df = docs.select(sanitize_text(text).alias("text"))
    with short_lived_scratch(), with_defaults(docs.sparkSession, NO_DICTIONARY_OPTIONS):
        chunks, num_partitions = tokenize_chunks(texts_df)
        unigrams_df = count_ngrams(chunks, 1, 1, None, num_partitions).select(
            "key", "count"
        )
        total_tokens, vocab_size = unigrams_df.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()

        root_df = unigrams_df.withColumn(
            "probability", (col("count") + 1) / (total_tokens + vocab_size + 1)
        )
        levels = [root_df.where(col("count") >= config.min_count)]
        states = []
        weights = [unigrams_df.withColumn("weight", lit(0.0))]
        for depth in range(1, config.depth + 1):
            frequent_keys = KeyFilter.of_many(
                stacked([level_df.select("key") for level_df in levels])
            )
            with short_lived_scratch():
                ngrams_df = count_ngrams(
                    chunks, depth + 1, config.min_count, frequent_keys, num_partitions
                )
                states_df, level_df = _select_divergent_contexts(
                    ngrams_df, levels[-1], config
                )
            levels.append(level_df)
            states.append(states_df.withColumn("depth", lit(depth)))
            weights.append(
                states_df.selectExpr(
                    "context as key", "0L as count", "log10(backoff) as weight"
                )
            )
            weights.append(
                level_df.where("weight is not null").selectExpr(
                    "key", "0L as count", "weight"
                )
            )

        weights_df = checkpoint_step(
            aggregate(
                stacked(weights), ["key"], count="sum(count)", weight="sum(weight)"
            ),
            outlive=True,
        )
        return SuffixTree(
            config.depth,
            total_tokens,
            vocab_size,
            checkpoint_step(stacked(states), outlive=True),
            weights_df,
        )


def score_texts(docs: DataFrame, tree: SuffixTree, text: str = "text") -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities of its full text.

    ``score`` uses the whole tree and ``base_score`` only its root. All out-of-vocabulary words map to a single
    unknown token. A null or empty text has only the end token. Duplicate rows and rows with a null id are scored
    like any other, and other columns are ignored.
    """
    texts_df = docs.select(
        col("doc_id").cast("long"), sanitize_text(text).alias("text")
    )
    sums_df = sum_weights(texts_df, tree.weights, tree.depth + 1)
    base_score = col("log_counts") - col("n_tokens") * math.log10(
        tree.train_tokens + tree.distinct_tokens + 1
    )
    score = base_score + col("weight")
    return sums_df.select(
        "doc_id",
        "n_tokens",
        "n_known",
        base_score.alias("base_score"),
        score.alias("score"),
    )


def _select_divergent_contexts(
    ngrams_df: DataFrame, prev_level_df: DataFrame, config: SuffixTreeConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the contexts that pass the divergence test, and the n-grams with their last token's ``probability``."""
    totals_df = prev_level_df.selectExpr("key as context", "count as total")
    parents_df = prev_level_df.selectExpr("key as suffix", "probability as inherited")
    discounted_prob = (col("count") - config.discount) / col("total")
    ngrams_df = checkpoint_step(
        ngrams_df.join(parents_df, "suffix")
        .join(totals_df, "context")
        .withColumn("own", discounted_prob)
        .drop("suffix")
    )

    contexts_df = aggregate(
        ngrams_df,
        ["context", "total"],
        followers="count(*)",
        rest=f"(total - sum(count) + {config.discount}d * count(*)) / total",
        parent_rest="greatest(1 - sum(inherited), 1e-15)",
        own_part="sum(own * ln(own / inherited))",
    ).selectExpr(
        "context",
        "total",
        "followers",
        "own_part + rest * ln(rest / parent_rest) as divergence",
        "rest / parent_rest as backoff",
    )
    states_df = checkpoint_step(
        contexts_df.where(
            f"total * divergence >= {config.min_divergence}d * followers"
        ),
        outlive=True,
    )
    level_df = ngrams_df.join(
        states_df.select("context", "backoff"), "context", "left"
    ).selectExpr(
        "key",
        "count",
        "if(backoff is null, inherited, own) as probability",
        "log10(own / inherited / backoff) as weight",
    )
    return states_df, checkpoint_step(level_df, outlive=True)
