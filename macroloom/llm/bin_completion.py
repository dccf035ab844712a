"""Bin packing by bin completion (Korf 2002), using best-fit decreasing as the initial upper bound.

The search fills one bin at a time, always starting with the largest remaining item, and tries only undominated
completions. A branch is pruned as soon as its wasted capacity rules out using fewer bins than the best known solution.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence

PackedBin = tuple[int, ...]

# Completions are enumerated in batches of this size and tried in order of increasing waste within each batch.
_BATCH_SIZE = 64


def pack_bins(
    sizes: Sequence[int], capacity: int, steps_per_item: float
) -> list[PackedBin]:
    """Pack items of size 1 to ``capacity``, minimizing the bin count. Each bin lists its item sizes in descending order.

    The result is optimal if the search finishes within its step budget. Otherwise it is the best packing found, which
    is never worse than best-fit decreasing.
    """
    return _BranchAndBoundSearch(sizes, capacity, steps_per_item * len(sizes)).run()


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[PackedBin]:
    """Assign each item, largest first, to the fullest bin that can hold it."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        if (best_fit_idx := bisect_left(open_bins, (size, 0))) < len(open_bins):
            free_space, bin_idx = open_bins.pop(best_fit_idx)
        else:
            free_space, bin_idx = capacity, len(bins)
            bins.append([])
        bins[bin_idx].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_idx))
    return [tuple(items) for items in bins]


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Compute a lower bound on the bin count from the total size plus the unfillable space in bins with large items."""
    sorted_sizes = sorted(sizes)
    waste = carryover = next_idx = 0
    for size in reversed(sorted_sizes):
        if 2 * size <= capacity:
            break
        free_space = capacity - size
        while sorted_sizes[next_idx] <= free_space:
            carryover += sorted_sizes[next_idx]
            next_idx += 1
        waste = waste + max(0, free_space - carryover)
        carryover = max(0, carryover - free_space)
    return -(-(sum(sizes) + waste) // capacity)


class _BranchAndBoundSearch:
    """Depth-first branch-and-bound search. Sets of sizes are stored as bitsets, where bit ``n`` represents size ``n``."""

    def __init__(self, sizes: Sequence[int], capacity: int, steps: float):
        self.sizes = sizes
        self.capacity = capacity
        self.steps = steps
        self.stock = Counter(sizes)
        self.available = sum(1 << size for size in self.stock)

    def run(self) -> list[PackedBin]:
        best = best_fit_decreasing(self.sizes, self.capacity)
        lower_bound = bin_count_lower_bound(self.sizes, self.capacity)
        total_size, waste = sum(self.sizes), 0
        path: list[PackedBin] = []
        stack = [self._fillings()]
        while stack and len(best) > lower_bound and self.steps > 0:
            waste_budget = (len(best) - 1) * self.capacity - total_size - waste
            candidates = (
                completion
                for completion in stack[-1]
                if self.capacity - sum(completion) <= waste_budget
            )
            if waste_budget >= 0 and (completion := next(candidates, ())):
                self._change_stock(completion, -1)
                path.append(completion)
                waste += self.capacity - sum(completion)
                stack.append(self._fillings())
                if not self.available:
                    best = path.copy()
            else:
                stack.pop()
                if path:
                    waste -= self.capacity - sum(path[-1])
                    self._change_stock(path.pop(), 1)
        # If the step budget ran out, finishing the partial solution with best-fit decreasing may still use fewer bins.
        return (
            min(
                best,
                path + best_fit_decreasing(list(self.stock.elements()), self.capacity),
                key=len,
            )
            if path
            else best
        )

    def _fillings(self) -> Iterator[PackedBin]:
        """Yield undominated completions containing the largest remaining item. An exact fit flushes the batch early."""
        batch: list[PackedBin] = []
        for num_seen, completion in enumerate(self._greedy_fillings(), start=1):
            if not self._is_dominated(completion):
                batch.append(completion)
            if num_seen % _BATCH_SIZE == 0 or sum(completion) == self.capacity:
                yield from sorted(batch, key=sum, reverse=True)
                batch = []
        yield from sorted(batch, key=sum, reverse=True)

    def _greedy_fillings(self) -> Iterator[PackedBin]:
        """Yield completions that cannot be extended with a smaller item, starting with those that use larger items."""
        items = [self.available.bit_length() - 1]
        min_size = (self.available & -self.available).bit_length() - 1
        free_space = self.capacity - items[0]
        max_size = items[0]
        while self.steps > 0:
            while (size := self._largest_up_to(min(max_size, free_space))) > 0:
                count = min(self.stock[size] - items.count(size), free_space // size)
                items += [size] * count
                free_space = free_space - size * count
                max_size = size - 1
            self.steps -= len(items)
            yield tuple(items)
            # Backtrack: removing an item only helps if at least two smaller items can replace it.
            max_size = 0
            while max_size < min_size:
                if len(items) == 1:
                    return
                free_space += items[-1]
                max_size = min(items.pop() - 1, free_space - min_size)

    def _is_dominated(self, completion: PackedBin) -> bool:
        """Check whether an unpacked item could be added to the bin or replace smaller items, excluding the largest."""
        remaining_sizes = self.available
        for size, count in Counter(completion).items():
            if self.stock[size] == count:
                remaining_sizes ^= 1 << size
        subset_sums = multi_item_sums = 0
        for size in completion[1:]:
            multi_item_sums |= subset_sums << size
            subset_sums |= (subset_sums | 1) << size
        return bool(
            remaining_sizes
            & (
                multi_item_sums
                | _expand_size_bitset(subset_sums | 1, self.capacity - sum(completion))
            )
        )

    def _largest_up_to(self, max_size: int) -> int:
        return (self.available & ((2 << max_size) - 1)).bit_length() - 1

    def _change_stock(self, completion: PackedBin, delta: int) -> None:
        for size in completion:
            self.stock[size] += delta
            self.available = (
                self.available | 1 << size
                if self.stock[size]
                else self.available & ~(1 << size)
            )


def _expand_size_bitset(bitset: int, max_offset: int) -> int:
    """Return the bitset of all sizes that exceed a size in ``bitset`` by 1 to ``max_offset``."""
    expanded = bitset << 1 if max_offset else 0
    offset = 1
    while offset < max_offset:
        shift = min(offset, max_offset - offset)
        expanded = expanded | expanded << shift
        offset = offset + shift
    return expanded
