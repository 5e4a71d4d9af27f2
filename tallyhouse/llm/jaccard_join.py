"""An exact Jaccard self-join on word shingles that returns connected components without materialising all pairs.

1. Compute PartEnum signatures for each document. Similar documents are guaranteed to share at least one.
2. Choose a pivot document for each shared signature. A pivot and all documents with a signature assigned to it form
   a candidate group, so every candidate pair falls within a group.
3. Verify each candidate group against the texts, in blocks of bounded size. Each block returns a spanning forest.
4. In a multi-block group, cross-block pairs only need checking if they are not yet connected. Large duplicate groups
   are already connected at this point, and documents that only share a passage are pruned by counting their shingles
   that occur in other components. The remaining candidates are verified against every block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, xxhash64

from tallyhouse.llm.arrays import RaggedArray, mix64, run_start_mask, text_slices
from tallyhouse.llm.key_filter import build_doc_id_prefilter
from tallyhouse.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    pack,
    build_records,
    unpack_records,
)
from tallyhouse.llm.partenum import PartEnum
from tallyhouse.llm.steps import (
    deduplicate_by_keys,
    estimate_num_partitions,
    checkpoint_step,
    sanitize_text,
)
from tallyhouse.llm.words import TokenizedWords
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.components import connected_components
from tallyhouse.sinks.tables import short_lived_scratch

_POSTING_DTYPE = np.dtype([("signature", np.int64), ("doc_id", np.int64)])
_SHINGLES_PER_PARTITION = 4_000_000


def similarity_components(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    text: str = "text",
    block_shingles: int = 250_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the component) for every input row.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set contains its distinct shingles,
    or its whole word sequence if it is shorter than one shingle. Two documents match if
    ``100 * intersection >= percent * union``. A text that is null or has no words has an empty set and no matches.
    A row with a null ``doc_id`` has no matches and a null component. Rows that share an id are all kept, in one
    component. Other columns are ignored. ``block_shingles`` limits how much a task verifies at once and does not
    affect the result.
    """
    rows = docs.select(col("doc_id").cast("long"), sanitize_text(text).alias("text"))
    with short_lived_scratch():
        signatures = checkpoint_step(_sign(rows, shingle_words, PartEnum(percent)))
        sizes = signatures.select("doc_id", "n_shingles")
        candidates = checkpoint_step(
            _build_candidate_groups(signatures).join(
                aggregate(sizes, ["doc_id"], size="min(n_shingles)"), "doc_id"
            )
        )
        texts = checkpoint_step(
            rows.where(build_doc_id_prefilter(candidates)).distinct()
        )

        verifier = _CandidateVerifier(texts, shingle_words, percent, block_shingles)
        block_counts = verifier.blocks_of(candidates, ["pivot"])
        initial_components = _find_min_component_ids(
            verifier.links_within_blocks(candidates.join(block_counts, "pivot"))
        )
        result = _relabel_components(
            sizes.withColumn("component_id", col("doc_id")), initial_components
        )

        multi_block = candidates.join(
            block_counts.where("blocks > 1"), "pivot", "left_semi"
        )
        unresolved = _filter_multi_component_groups(
            _relabel_components(
                multi_block.withColumn("component_id", col("doc_id")),
                initial_components,
            )
        )
        if not unresolved.isEmpty():
            verifier = replace(
                verifier,
                texts=checkpoint_step(texts.where(build_doc_id_prefilter(unresolved))),
            )
            unresolved = _filter_multi_component_groups(
                verifier.with_enough_in_common(unresolved)
            )
        if not unresolved.isEmpty():
            result = _relabel_components(
                result,
                _find_min_component_ids(verifier.links_across_blocks(unresolved)),
            )
        return checkpoint_step(
            result.select("doc_id", "n_shingles", "component_id"), outlive=True
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, text: str = "text"
) -> DataFrame:
    """Return the document with the smallest id in each component, with all columns.

    Rows with no words or no id cannot match and are all kept. A duplicated row is kept once. Rows that the
    prefilter rules out as duplicates are not shuffled.
    """
    components = similarity_components(docs, shingle_words, percent, text)
    doc_flags = aggregate(
        components,
        ["doc_id"],
        is_copy="min(component_id) != doc_id",
        is_repeated="count(*) > 1",
    )
    candidates = checkpoint_step(doc_flags.where("is_copy or is_repeated"))
    is_candidate = build_doc_id_prefilter(candidates)
    duplicates = candidates.where("is_copy")
    kept = docs.where(is_candidate).join(
        duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti"
    )
    return docs.where(~is_candidate).union(
        deduplicate_by_keys(kept, [col("doc_id"), xxhash64(text)])
    )


def _sign(docs: DataFrame, shingle_words: int, scheme: PartEnum) -> DataFrame:
    def compute_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, shingle_sets in _shingle_batches(batches, shingle_words):
            columns = [
                batch["doc_id"],
                shingle_sets.lengths,
                scheme.signatures(shingle_sets).to_binary(),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "signatures"])

    return docs.mapInArrow(
        compute_signatures, "doc_id long, n_shingles long, signatures binary"
    )


def _shingle_batches(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            yield batch[row_slice], TokenizedWords.of(
                batch["text"][row_slice]
            ).shingle_hashes(shingle_words)


def _build_candidate_groups(signatures: DataFrame) -> DataFrame:
    """Return the distinct ``(pivot, doc_id)`` pairs for signatures shared by multiple documents.

    Only the first two postings of a signature in each batch go to its owning partition, which is enough to detect
    that it is shared. The rest are already known to be shared and are spread over all partitions to avoid hot keys.
    """
    num_partitions = estimate_num_partitions(
        signatures, col("n_shingles"), _SHINGLES_PER_PARTITION
    )

    def partition_postings(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["signatures"], 8 << 20):
                signature_bytes = RaggedArray.of_bytes(batch["signatures"][row_slice])
                doc_ids = np.repeat(
                    batch["doc_id"][row_slice].to_numpy(), signature_bytes.lengths // 8
                )
                postings = _sort_by_signature(
                    build_records(
                        _POSTING_DTYPE, signature_bytes.values.view(np.int64), doc_ids
                    )
                )
                overflow = (
                    np.flatnonzero(
                        postings["signature"][2:] == postings["signature"][:-2]
                    )
                    + 2
                )
                partition_keys = postings["signature"].copy()
                partition_keys[overflow] = mix64(postings["doc_id"][overflow])
                yield pack(postings, partition_keys % num_partitions)

    def filter_shared_signatures(
        key: tuple[pa.Scalar], packed_records: pa.Table
    ) -> pa.Table:
        postings = _sort_by_signature(
            unpack_records(packed_records, _POSTING_DTYPE).values
        )
        is_first = run_start_mask(postings["signature"])
        is_owned = postings["signature"] % num_partitions == key[0].as_py()
        is_shared = ~(is_owned & is_first & np.roll(is_first, -1))
        return pa.table(
            {name: postings[name][is_shared] for name in _POSTING_DTYPE.names}
            | {"leads": (is_owned & is_first)[is_shared]}
        )

    packed_postings = (
        signatures.where("doc_id is not null")
        .select("doc_id", "signatures")
        .mapInArrow(partition_postings, PACKED_RECORDS_SCHEMA)
    )
    shared = checkpoint_step(
        packed_postings.groupBy("part").applyInArrow(
            filter_shared_signatures, "signature long, doc_id long, leads boolean"
        )
    )
    pivots = shared.where("leads").selectExpr("signature", "doc_id as pivot")
    return shared.join(pivots, "signature").select("pivot", "doc_id").distinct()


def _sort_by_signature(postings: np.ndarray) -> np.ndarray:
    """Sort postings by signature, with the lowest id hash first in each run so duplicates share few distinct pivots."""
    postings = postings.take(np.argsort(postings["signature"]))
    starts = np.flatnonzero(run_start_mask(postings["signature"]))
    ids = postings["doc_id"]
    hashes = RaggedArray(mix64(ids), np.append(starts, len(ids)))
    min_indices = np.flatnonzero(
        hashes.values
        == np.repeat(np.minimum.reduceat(hashes.values, starts), hashes.lengths)
    )
    min_indices = min_indices[np.searchsorted(min_indices, starts)]
    ids[starts], ids[min_indices] = ids[min_indices], ids[starts]
    return postings


def _find_min_component_ids(edges: DataFrame) -> DataFrame:
    """Map each ``component_id`` in the edge list to the ``smallest`` id reachable from it."""
    nodes = checkpoint_step(connected_components(edges))
    min_ids = checkpoint_step(aggregate(nodes, ["component"], smallest="min(node)"))
    return nodes.join(min_ids, "component").selectExpr(
        "node as component_id", "smallest"
    )


def _relabel_components(df: DataFrame, min_ids: DataFrame) -> DataFrame:
    joined = df.join(min_ids, "component_id", "left")
    return joined.withColumn("component_id", coalesce("smallest", "component_id")).drop(
        "smallest"
    )


def _filter_multi_component_groups(candidates: DataFrame) -> DataFrame:
    """Return candidates whose group spans multiple components. ``main`` flags the group's largest component."""
    candidates = checkpoint_step(
        candidates.select("pivot", "doc_id", "size", "component_id")
    )
    components = aggregate(candidates, ["pivot", "component_id"], size="sum(size)")
    group_stats = aggregate(
        components,
        ["pivot"],
        components="count(*)",
        largest="max(struct(size, component_id))",
    )
    joined = candidates.join(
        checkpoint_step(group_stats.where("components > 1")), "pivot"
    )
    return joined.selectExpr(
        *candidates.columns, "component_id = largest.component_id as main"
    )


@dataclass(frozen=True)
class _CandidateVerifier:
    """Verifies candidates by computing the exact Jaccard similarity of their ``texts``."""

    texts: DataFrame
    shingle_words: int
    percent: int
    block_shingles: int

    def blocks_of(self, candidates: DataFrame, keys: list[str]) -> DataFrame:
        """Return the number of ``blocks`` needed for each group of candidates with the same keys."""
        return checkpoint_step(
            aggregate(
                candidates,
                keys,
                blocks=f"least(sum(size) div {self.block_shingles} + 1, count(*))",
            )
        )

    def links_within_blocks(self, candidates: DataFrame) -> DataFrame:
        """Find edges within each block. The pivot is replicated to all its blocks to connect duplicates across them."""
        block_ids_expr = "if(doc_id = pivot, sequence(0, blocks - 1), array(pmod(xxhash64(pivot, doc_id), blocks)))"
        assignments = candidates.selectExpr(
            "pivot",
            "doc_id",
            "doc_id as component_id",
            f"explode({block_ids_expr}) as block",
        )
        return self._links(assignments, ["pivot", "block"])

    def with_enough_in_common(self, candidates: DataFrame) -> DataFrame:
        """Prune documents that share too few shingles with other components to reach the similarity threshold."""
        shingle_words = self.shingle_words

        def compute_shingles(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, shingle_sets in _shingle_batches(batches, shingle_words):
                yield batch.drop_columns("text").append_column(
                    "shingles", shingle_sets.to_arrow()
                )

        docs = (
            candidates.select("doc_id", "component_id")
            .distinct()
            .join(self.texts, "doc_id")
        )
        shingle_sets = docs.mapInArrow(
            compute_shingles, "doc_id long, component_id long, shingles array<long>"
        )
        shingles = shingle_sets.selectExpr(
            "doc_id", "component_id", "explode(shingles) as shingle"
        )
        shared_shingles = aggregate(
            shingles, ["shingle"], crosses="min(component_id) != max(component_id)"
        ).where("crosses")
        counts = aggregate(
            shingles.join(checkpoint_step(shared_shingles), "shingle", "left_semi"),
            ["doc_id"],
            common="count(*)",
        )
        return candidates.join(counts, "doc_id").where(
            f"100 * common >= {self.percent} * size"
        )

    def links_across_blocks(self, candidates: DataFrame) -> DataFrame:
        """Find edges across blocks.

        Blocks outside the main component have negative ids. Each is paired with itself and every higher-numbered block.
        """
        block_counts = self.blocks_of(candidates, ["pivot", "main"])
        counts_by_pivot = checkpoint_step(
            aggregate(
                block_counts,
                ["pivot"],
                mains="max_by(blocks, main)",
                others="min_by(blocks, main)",
            )
        )
        block_expr = "if(main, pmod(xxhash64(doc_id), mains), -1 - pmod(xxhash64(doc_id), others)) as block"
        partner_expr = "explode(sequence(-others, if(main, -1, mains - 1))) as partner"
        assignments = candidates.join(counts_by_pivot, "pivot").selectExpr(
            "pivot", "doc_id", "component_id", block_expr, partner_expr
        )
        block_pair = {
            "block": least("block", "partner"),
            "partner": greatest("block", "partner"),
        }
        return self._links(
            assignments.withColumns(block_pair), ["pivot", "block", "partner"]
        )

    def _links(self, assignments: DataFrame, group_keys: list[str]) -> DataFrame:
        shingle_words = self.shingle_words
        percent = self.percent

        def verify(docs: pa.Table) -> pa.Table:
            shingle_sets = TokenizedWords.of(
                docs["text"].combine_chunks()
            ).shingle_numbers(shingle_words)
            edges = np.array(
                list(
                    _find_spanning_edges(
                        shingle_sets, docs["component_id"].to_numpy(), percent
                    )
                ),
                np.int64,
            )
            return pa.table(list(edges.reshape(-1, 2).T), ["a", "b"])

        return checkpoint_step(
            assignments.join(self.texts, "doc_id")
            .groupBy(group_keys)
            .applyInArrow(verify, "a long, b long")
        )


def _find_spanning_edges(
    shingle_sets: RaggedArray, labels: np.ndarray, percent: int
) -> Iterator[tuple[int, int]]:
    """Yield edges connecting the labels of similar sets, as one star graph per component. Visited sets are skipped."""
    doc_freqs = np.bincount(shingle_sets.values)
    sizes = shingle_sets.lengths
    shared_counts = shingle_sets.sums(doc_freqs[shingle_sets.values] > 1)
    shingle_mask = np.zeros(len(doc_freqs), bool)
    unvisited = np.flatnonzero((100 * shared_counts >= percent * sizes) & (sizes > 0))

    def filter_similar(
        row: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        return candidates[
            100 * overlaps >= percent * (sizes[row] + sizes[candidates] - overlaps)
        ]

    while len(unvisited) > 1:
        component_labels = []
        frontier = []
        matched_labels = labels[unvisited[:1]]
        while True:
            if len(matched_labels):
                is_matched = np.isin(labels[unvisited], matched_labels)
                component_labels += matched_labels.tolist()
                frontier += unvisited[is_matched].tolist()
                unvisited = unvisited[~is_matched]
            if not frontier or not len(unvisited):
                break
            row = frontier.pop()
            candidates = filter_similar(
                row, unvisited, np.minimum(shared_counts[row], shared_counts[unvisited])
            )
            shingle_mask[shingle_sets[row]] = True
            candidate_sets = shingle_sets.take(candidates)
            matched_labels = labels[
                filter_similar(
                    row,
                    candidates,
                    candidate_sets.sums(shingle_mask[candidate_sets.values]),
                )
            ]
            shingle_mask[shingle_sets[row]] = False
        min_label, *other_labels = sorted(set(component_labels))
        yield from ((min_label, label) for label in other_labels)
