"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, VLDB 2006).

Similar sets have similar sizes, and within a size band a Jaccard threshold bounds the Hamming distance between two
sets. The domain is partitioned into groups and each group into parts. A signature is the projection of a set onto
a subset of one group's parts, and all subsets that omit ``spare_parts`` parts are enumerated. It takes more than
``spare_parts`` differing elements to change every signature of a group, and a band has enough groups that this
cannot happen in all of them, so similar sets always share a signature.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from tallyhouse.llm.arrays import RaggedArray, mix64, lengths_to_offsets, concat_ranges

_HASH_BITS = 58
_MAX_COUNT = 31


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for pairs of sets with ``100 * intersection >= percent * union``."""

    percent: int
    parts: int = 3
    spare_parts: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or not 0 <= self.spare_parts < self.parts:
            raise ValueError(
                "percent must be in 1 .. 100 and spare_parts in 0 .. parts - 1"
            )

    def signatures(self, sets: RaggedArray) -> RaggedArray:
        """Return the signatures of each set of 64-bit hashes. An empty set has none.

        Band ``b`` covers the sizes with bit length ``b``. Two sets are matched in the band of the smaller one, so a
        set also gets signatures in every lower band that could contain a similar set.
        """
        sizes = sets.lengths
        max_bands = np.frexp(sizes)[1]
        min_bands = np.frexp(-(-sizes * self.percent // 100))[1]
        band_counts = np.where(sizes > 0, max_bands - min_bands + 1, 0)
        per_band = self._sign(
            sets.take(np.repeat(np.arange(len(sets)), band_counts)),
            concat_ranges(min_bands, band_counts),
        )
        return RaggedArray(
            per_band.values, per_band.offsets[lengths_to_offsets(band_counts)]
        )

    def _sign(self, sets: RaggedArray, bands: np.ndarray) -> RaggedArray:
        """Return each set's signatures in its given band, after prefix filtering.

        Signatures that cover few or no elements cause false positives. A band therefore has 25% more groups than
        required, and a set keeps only a prefix of its signatures in a global order (most elements first): the
        shortest prefix that its differences from a similar set cannot change entirely. Of two similar sets, the one
        with the lower cutoff thus keeps an unchanged signature that is also in the other's prefix.
        """
        sizes, max_sizes = sets.lengths, (1 << bands) - 1
        group_counts = (
            self._differences(max_sizes, max_sizes * 100 // self.percent)
            * 5
            // 4
            // (self.spare_parts + 1)
            + 1
        )
        max_distances = self._differences(
            sizes, np.where(sizes > max_sizes, max_sizes, sizes * 100 // self.percent)
        )

        signatures = self._enumerate(sets, bands, group_counts)
        thresholds = RaggedArray.of(
            self._milestones(signatures).ravel(), group_counts * (self.spare_parts + 1)
        )
        cutoffs = np.array(
            [
                np.partition(row, k)[k]
                for row, k in zip(thresholds, max_distances.tolist())
            ],
            np.int64,
        )
        all_signatures = RaggedArray.of(
            signatures.ravel(), group_counts * signatures.shape[1]
        )
        return all_signatures.filter(
            all_signatures.values <= np.repeat(cutoffs, all_signatures.lengths)
        )

    def _differences(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        return (sizes + other_sizes) * (100 - self.percent) // (100 + self.percent)

    def _subsets(self) -> list[tuple[int, ...]]:
        return list(combinations(range(self.parts), self.parts - self.spare_parts))

    def _enumerate(
        self, sets: RaggedArray, bands: np.ndarray, group_counts: np.ndarray
    ) -> np.ndarray:
        """Return signatures with a row per group and a column per subset. Those covering more elements sort first."""
        group_offsets = lengths_to_offsets(group_counts)
        sizes = sets.lengths
        cells = np.repeat(group_offsets[:-1] * self.parts, sizes)
        cells += (sets.values & 0x7FFFFFFF) * np.repeat(
            group_counts * self.parts, sizes
        ) >> 31
        sums = np.zeros((group_offsets[-1], self.parts), np.int64)
        np.add.at(sums.ravel(), cells, sets.values)
        counts = np.bincount(cells, minlength=sums.size).reshape(sums.shape)

        group_ids = concat_ranges(bands << 32, group_counts)
        columns = []
        for subset_id, subset in enumerate(self._subsets()):
            hashes = mix64(
                sum(sums[:, part] for part in subset)
                + mix64(group_ids | subset_id << 40)
            )
            element_counts = np.minimum(
                sum(counts[:, part] for part in subset), _MAX_COUNT
            )
            columns.append(
                _MAX_COUNT - element_counts << _HASH_BITS
                | hashes & (1 << _HASH_BITS) - 1
            )
        return np.column_stack(columns)

    def _milestones(self, signatures: np.ndarray) -> np.ndarray:
        """Return, in column ``n``, each group's lowest cutoff that keeps a signature intact after ``n`` differences."""
        columns = []
        for distance in range(self.spare_parts + 1):
            intact_subsets = [
                [
                    subset_id
                    for subset_id, subset in enumerate(self._subsets())
                    if set(changed_parts).isdisjoint(subset)
                ]
                for changed_parts in combinations(range(self.parts), distance)
            ]
            columns.append(
                np.maximum.reduce(
                    [np.minimum.reduce(signatures.T[ids]) for ids in intact_subsets]
                )
            )
        return np.column_stack(columns)
