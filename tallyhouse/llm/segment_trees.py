"""Byte-pair merging with a segment tree over the ranks of adjacent pairs.

Leaf ``i`` holds ``rank << 32 | i`` for the pair that starts at symbol ``i``, and an internal node holds the minimum
of its children, so the root identifies the leftmost pair of the lowest rank. A merge updates three leaves, each in
logarithmic time. Symbols stay in place and form a doubly linked list through ``prev_pos`` and ``next_pos``.
"""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.arrays import RaggedArray, concat_ranges
from tallyhouse.llm.vocabulary import NO_MERGE, Vocabulary

_DELETED = -1
_NO_PAIR = NO_MERGE << 32
_POSITION_MASK = 0xFFFFFFFF

# Trees of equal width are processed in batches of about this many leaves, so that they fit in the CPU cache.
_FOREST_LEAVES = 1 << 16
# With fewer trees than this, vectorisation costs more than it saves.
_MIN_FOREST_TREES = 8


def merge_by_segment_trees(
    sequences: RaggedArray, vocabulary: Vocabulary
) -> RaggedArray:
    """Apply BPE merges to each sequence, one pair at a time, until no mergeable pair remains."""
    symbols = sequences.values.copy()
    lengths = sequences.lengths
    heights = np.frexp(lengths)[1]
    unbatched_rows = []
    for height in np.unique(heights[lengths > 1]).tolist():
        same_height_rows = np.flatnonzero(heights == height)
        if len(same_height_rows) < _MIN_FOREST_TREES:
            unbatched_rows += same_height_rows.tolist()
            continue
        batch_size = max(_FOREST_LEAVES >> height, 8 * _MIN_FOREST_TREES)
        for rows in np.array_split(
            same_height_rows, -(-len(same_height_rows) // batch_size)
        ):
            positions = concat_ranges(sequences.offsets[rows], lengths[rows])
            symbols[positions] = _merge_forest(
                symbols[positions], lengths[rows], height, vocabulary
            )
    if unbatched_rows:
        ranks = dict(zip(vocabulary.pairs.tolist(), range(len(vocabulary.pairs))))
        merged_ids = vocabulary.merged.tolist()
        rows = RaggedArray(symbols, sequences.offsets)
        for row in unbatched_rows:
            rows[row][:] = _merge_sequence(rows[row].tolist(), ranks, merged_ids)
    return RaggedArray(symbols, sequences.offsets).filter(symbols != _DELETED)


def _merge_sequence(
    symbols: list[int], ranks: dict[int, int], merged_ids: list[int]
) -> list[int]:
    """Merge a single sequence. A trailing sentinel, which never merges, makes the linked list circular."""
    symbols = [*symbols, _DELETED]
    width = len(symbols)
    prev_pos = [width - 1, *range(width - 1)]
    next_pos = [*range(1, width), 0]

    def compute_leaf(position: int) -> int:
        return (
            ranks.get(symbols[position] << 32 | symbols[next_pos[position]], NO_MERGE)
            << 32
            | position
        )

    tree = [_NO_PAIR] * width + [compute_leaf(position) for position in range(width)]
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while tree[1] < _NO_PAIR:
        left = tree[1] & _POSITION_MASK
        right = next_pos[left]
        symbols[left], symbols[right] = merged_ids[tree[1] >> 32], _DELETED
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for position in (prev_pos[left], left, right):
            node = width + position
            min_value = compute_leaf(position)
            while node and tree[node] != min_value:
                tree[node] = min_value
                node, min_value = node >> 1, min(min_value, tree[node ^ 1])
    return symbols[:-1]


def _merge_forest(
    values: np.ndarray, lengths: np.ndarray, height: int, vocabulary: Vocabulary
) -> np.ndarray:
    """Merge a batch of sequences shorter than ``2 ** height``, as a vectorised form of ``_merge_sequence``.

    The trees are concatenated into one array per level. ``levels[0]`` holds the leaves and ``levels[height]`` the
    roots; the parent of node ``i`` is node ``i >> 1`` of the next level.
    """
    positions = np.arange(len(lengths) << height)
    occupied = concat_ranges(positions[:: 1 << height], lengths)
    symbols = np.full(len(positions), _DELETED, np.int32)
    symbols[occupied] = values
    prev_pos = np.roll(positions, 1)
    next_pos = np.roll(positions, -1)

    def compute_leaves(indices: np.ndarray) -> np.ndarray:
        return (
            vocabulary.ranks(symbols[indices], symbols[next_pos[indices]]).astype(
                np.int64
            )
            << 32
            | indices
        )

    levels = [np.full(len(positions), _NO_PAIR)]
    levels[0][occupied] = compute_leaves(occupied)
    for _ in range(height):
        levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))

    while len(roots := levels[height][levels[height] < _NO_PAIR]):
        left = roots & _POSITION_MASK
        right = next_pos[left]
        symbols[left], symbols[right] = vocabulary.merged[roots >> 32], _DELETED
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        changed = np.concatenate([prev_pos[left], left])
        levels[0][changed], levels[0][right] = compute_leaves(changed), _NO_PAIR
        nodes = np.concatenate([changed, right])
        for child_level, parent_level in zip(levels, levels[1:]):
            min_values = np.minimum(child_level[nodes], child_level[nodes ^ 1])
            nodes >>= 1
            parent_level[nodes] = min_values
    return symbols[occupied]
