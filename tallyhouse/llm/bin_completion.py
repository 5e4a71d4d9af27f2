"""Bin packing by bin completion, a branch-and-bound search that fills one bin at a time.

Based on Korf, "An improved algorithm for optimal bin packing" (IJCAI 2003). Items of equal size are
interchangeable, so the search tracks a count per size and represents each bin as a tuple of item sizes.
"""

from __future__ import annotations

import random
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

PackedBin = tuple[int, ...]

_SMALL_SEARCH_STEPS = 10_000
_SUBPROBLEM_BINS = 100


def minimize_bins(
    sizes: Sequence[int], capacity: int, max_steps: int
) -> list[PackedBin]:
    """Pack all items, minimizing the number of bins within the step budget.

    Best-fit decreasing gives the initial incumbent, and each search tries to use one fewer bin. A global search can
    prove the incumbent optimal, but with thousands of bins it rarely backtracks to its earliest choices. Once it has
    used its share of ``max_steps``, the rest goes to local searches that repack the emptiest bins with a random
    sample of others. Exhausting the budget may give a suboptimal packing but never drops an item.
    """
    best = best_fit_decreasing(sizes, capacity)
    lower_bound = -(-(sum(sizes) + waste_lower_bound(sizes, capacity)) // capacity)
    steps = iter(range(max_steps // 4))
    while len(best) > lower_bound and (
        improved := _try_remove_bin(best, capacity, steps)
    ):
        best = improved
    if next(steps, None) is not None:
        return best

    rng = random.Random(0)
    for _ in range(max_steps * 3 // 4 // _SMALL_SEARCH_STEPS):
        if len(best) == lower_bound:
            break
        best.sort(key=sum)
        cumulative_waste = list(
            accumulate(capacity - sum(packed_bin) for packed_bin in best)
        )
        num_emptiest = (
            bisect_left(cumulative_waste, min(2 * capacity, cumulative_waste[-1])) + 1
        )
        other_bins = rng.sample(best[num_emptiest:], len(best[num_emptiest:]))
        bins_to_repack = best[:num_emptiest] + other_bins[:_SUBPROBLEM_BINS]
        if improved := _try_remove_bin(
            bins_to_repack, capacity, iter(range(_SMALL_SEARCH_STEPS))
        ):
            best = improved + other_bins[_SUBPROBLEM_BINS:]
    return best


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[PackedBin]:
    """Place each item, in decreasing size order, into the fullest bin that can fit it."""
    bins_by_residual: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    residual_mask = 0
    for size in sorted(sizes, reverse=True):
        if feasible_mask := residual_mask >> size:
            residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
            packed_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, packed_bin = capacity, []
        packed_bin.append(size)
        bins_by_residual[residual - size].append(packed_bin)
        residual_mask |= 1 << residual - size
    return [tuple(packed_bin) for bins in bins_by_residual for packed_bin in bins]


def waste_lower_bound(sizes: Iterable[int], capacity: int) -> int:
    """Return a lower bound on waste: the capacity left by items over half a bin that smaller items cannot fill."""
    counts, carry, waste = Counter(sizes), 0, 0
    for residual in range(1, (capacity + 1) // 2):
        carry += residual * (counts[residual] - counts[capacity - residual])
        waste = waste + max(-carry, 0)
        carry = max(carry, 0)
    return waste


def _try_remove_bin(
    bins: list[PackedBin], capacity: int, steps: Iterator[int]
) -> list[PackedBin] | None:
    sizes = [size for packed_bin in bins for size in packed_bin]
    slack = (len(bins) - 1) * capacity - sum(sizes)
    return (
        _BinCompletionSearch(sizes, capacity, steps).pack(slack)
        if waste_lower_bound(sizes, capacity) <= slack
        else None
    )


class _BinCompletionSearch:
    """A depth-first search with one level per bin. Sets of sizes and subset sums are stored as integer bitsets."""

    def __init__(
        self, sizes: Iterable[int], capacity: int, steps: Iterator[int]
    ) -> None:
        self.capacity, self.steps = capacity, steps
        self.counts = [0] * (capacity + 1)
        self.present = 0
        self._put_back(sizes)

    def pack(self, slack: int) -> list[PackedBin] | None:
        """Return the first packing that wastes at most ``slack``, or None if none is found within the step budget."""
        bins: list[PackedBin] = []
        stack: list[Iterator[PackedBin]] = []
        while self.present:
            if len(stack) == len(bins):
                stack.append(self._completions(slack))
            if completion := next(stack[-1], None):
                bins.append(completion)
                slack -= self.capacity - sum(completion)
            elif bins and self._step():
                stack.pop()
                slack += self.capacity - sum(bins.pop())
            else:
                return None
        return bins

    def _completions(self, slack: int) -> Iterator[PackedBin]:
        """Yield each undominated completion that contains the largest item and wastes at most ``slack``.

        The yielded items are marked as packed until the generator resumes.
        """
        largest = self.present.bit_length() - 1
        residual = self.capacity - largest
        self._take(largest)
        largest_fit = (self.present & (2 << residual) - 1).bit_length() - 1
        # The largest item that still fits dominates any subset with a smaller total.
        for total in range(
            residual if largest_fit > 0 else 0,
            max(residual - slack, largest_fit, 0) - 1,
            -1,
        ):
            for subset in self._summing_to(total):
                if not self._dominated(subset, residual - total):
                    yield (largest, *subset)
                if total == largest_fit:
                    self._put_back(subset)
                    break
        self._put_back([largest])

    def _summing_to(self, total: int) -> Iterator[list[int]]:
        """Yield each combination of sizes that sums to ``total``, larger items first.

        The yielded items are marked as packed until the generator resumes.
        """
        subset: list[int] = []
        max_size = total
        while True:
            size = (self.present & (2 << min(max_size, total)) - 1).bit_length() - 1
            if size > 0 and self._step():
                smallest = (self.present & -self.present).bit_length() - 1
                if size < total < size + smallest:
                    max_size = total - smallest
                    continue
                self._take(size)
                subset.append(size)
                total, max_size = total - size, size
                continue
            if total == 0:
                yield subset
            if not subset:
                return
            size = subset.pop()
            self._put_back([size])
            total, max_size = total + size, size - 1

    def _dominated(self, subset: list[int], waste: int) -> bool:
        """Check whether an unpacked item could be added, or could replace selected items totalling at most its size."""
        single_sums, multi_sums = 0, 0
        for size in subset:
            single_sums, multi_sums = (
                single_sums | 1 << size,
                multi_sums | (single_sums | multi_sums) << size,
            )
        improving_sizes = (single_sums | multi_sums | 1) << 1 if waste else 0
        covered = 1
        while covered < waste:
            shift = min(covered, waste - covered)
            improving_sizes = improving_sizes | improving_sizes << shift
            covered = covered + shift
        return bool((improving_sizes | multi_sums) & self.present)

    def _step(self) -> bool:
        return next(self.steps, None) is not None

    def _take(self, size: int) -> None:
        self.counts[size] -= 1
        if not self.counts[size]:
            self.present ^= 1 << size

    def _put_back(self, sizes: Iterable[int]) -> None:
        for size in sizes:
            self.counts[size] += 1
            self.present |= 1 << size
