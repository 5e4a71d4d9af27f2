"""Document toxicity scoring with a bag-of-subwords classifier."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, octet_length, xxhash64

from tallyhouse.llm.steps import PortableBroadcast, sanitize_text
from tallyhouse.llm.subword_model import SubwordModel, TrainingConfig, fit

TOXICITY_THRESHOLD = 0.5


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 48 << 20,
    config: TrainingConfig = TrainingConfig(),
    text: str = "text",
) -> SubwordModel:
    """Train a classifier on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Training uses a hash-based sample of untruncated texts, capped at ``max_rows`` rows and ``max_bytes`` in total.
    The text is the only feature. Null ids and labels are ignored, a document with conflicting labels is treated as
    toxic, and labelled texts are deduplicated. With no training examples, the model classifies nothing as toxic.
    """
    doc_labels = labels.select("doc_id", col("toxic").cast("int")).where(
        "toxic in (0, 1)"
    )
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    texts = docs.select("doc_id", sanitize_text(text).alias("text")).withColumn(
        "draw", xxhash64("text")
    )

    # Sample on hashes and sizes so that only the sampled texts are shuffled.
    labelled = texts.select("doc_id", "draw", octet_length("text").alias("bytes")).join(
        doc_labels, "doc_id"
    )
    by_hash = labelled.where(col("bytes") <= max_bytes).groupBy("draw", "bytes")
    deduped = by_hash.agg(
        F.min("doc_id").alias("doc_id"),
        F.round(avg("label")).cast("int").alias("label"),
    )
    running_bytes = F.sum("bytes").over(Window.orderBy("draw"))
    selected = (
        deduped.orderBy("draw")
        .limit(max_rows)
        .withColumn("so_far", running_bytes)
        .where(col("so_far") <= max_bytes)
    )
    sample = (
        texts.join(broadcast(selected), ["doc_id", "draw"])
        .select("draw", "text", "label")
        .distinct()
    )
    sample = sample.toArrow().sort_by("draw")
    return fit(sample["text"].combine_chunks(), sample["label"].to_numpy(), config)


def score_toxicity(
    docs: DataFrame, model: SubwordModel, text: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability that each full text is toxic. Requires no shuffle.

    Null and empty texts are scored as the zero vector. All rows, including duplicates, and all columns are
    preserved; an existing ``score`` column is overwritten.
    """
    return docs.withColumn("score", _build_scorer(docs, model)(sanitize_text(text)))


def drop_toxic(
    docs: DataFrame,
    model: SubwordModel,
    threshold: float = TOXICITY_THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.where(_build_scorer(docs, model)(sanitize_text(text)) < threshold)


def _build_scorer(docs: DataFrame, model: SubwordModel):
    """Build the toxicity scoring UDF.

    The model is safe to broadcast because it has a fixed number of buckets and at most one embedding per bucket.
    """
    broadcast_model = PortableBroadcast(docs.sparkSession, model)

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.probabilities(texts))

    # Mark the UDF nondeterministic so it runs once instead of being inlined into every expression that uses the score.
    return toxicity.asNondeterministic()
