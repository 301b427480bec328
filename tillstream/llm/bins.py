"""Best-fit-decreasing bin packing over a histogram of sizes.

Best fit places an item in the open bin with the smallest remaining capacity that can hold it. That bin remains the
best fit for items of the same size until no more fit, so a run of equal-sized items needs only one search per bin
it uses. The result is identical to placing the items one at a time.
"""

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

Histogram = Sequence[tuple[int, int]]
"""(size, item count) pairs in descending order of size. Sizes are positive."""

Runs = list[tuple[int, int]]
"""Run-length encoded bin assignments as (start rank, bin number) pairs. Ranks are 0-based, by descending size."""


def best_fit_decreasing(histogram: Histogram, capacities: Iterator[int]) -> Runs | None:
    """Pack items into bins, taking each new bin's capacity from `capacities`. Return None if it is exhausted.

    An item that exceeds the capacity of its newly opened bin is placed in that bin alone.
    """
    open_bins = OpenBins()
    num_opened = 0
    rank = 0
    runs = []
    for size, count in histogram:
        while count:
            if (best_fit := open_bins.take_tightest(size)) is None:
                if (capacity := next(capacities, None)) is None:
                    return None
                best_fit = (max(capacity, size), num_opened)
                num_opened = num_opened + 1
            remaining_capacity, number = best_fit
            if not runs or runs[-1][1] != number:
                runs.append((rank, number))
            num_placed = min(count, remaining_capacity // size)
            open_bins.add(remaining_capacity - num_placed * size, number)
            rank = rank + num_placed
            count = count - num_placed
    return runs


def pack_evenly(histogram: Histogram, num_bins: int) -> Runs:
    """Pack items into `num_bins` bins, binary searching for the capacity best fit needs (Coffman et al., 1978).

    The total capacity is split as evenly as integers allow, so when all items have the same size, the item counts
    per bin differ by at most one.
    """

    def try_pack(capacity: int) -> Runs | None:
        return best_fit_decreasing(
            histogram,
            ((capacity + offset) // num_bins for offset in reversed(range(num_bins))),
        )

    infeasible_capacity = _capacity_lower_bound(histogram, num_bins) - 1
    step = 1
    while (runs := try_pack(infeasible_capacity + step)) is None:
        infeasible_capacity = infeasible_capacity + step
        step = 2 * step
    while step := step // 2:
        if (candidate_runs := try_pack(infeasible_capacity + step)) is None:
            infeasible_capacity += step
        else:
            runs = candidate_runs
    return runs


def _capacity_lower_bound(histogram: Histogram, num_bins: int) -> int:
    """Return `num_bins` times the average bin load, excluding oversized items and the bins they occupy alone."""
    remaining_size = sum(size * count for size, count in histogram)
    shared_bins = num_bins
    for size, count in histogram:
        if size * shared_bins <= remaining_size:
            break
        remaining_size = remaining_size - size * count
        shared_bins = shared_bins - count
    return remaining_size * num_bins // shared_bins


@dataclass(slots=True)
class _Node:
    key: tuple[int, int]
    priority: float
    left: "_Node | None" = None
    right: "_Node | None" = None


@dataclass
class OpenBins:
    """Open bins keyed by (remaining capacity, bin number) in a treap, a search tree balanced by random priorities."""

    _root: _Node | None = None
    _random: random.Random = field(default_factory=lambda: random.Random(0))

    def add(self, remaining_capacity: int, number: int) -> None:
        left, right = _split_treap(self._root, (remaining_capacity, number))
        self._root = _merge(
            _merge(left, _Node((remaining_capacity, number), self._random.random())),
            right,
        )

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit (remaining capacity, bin number) for `size`, if any. Ties go to the lowest bin number."""
        too_small, candidates = _split_treap(self._root, (size, 0))
        best_fit = candidates
        while best_fit and best_fit.left:
            best_fit = best_fit.left
        if best_fit:
            remaining_capacity, number = best_fit.key
            _, candidates = _split_treap(candidates, (remaining_capacity, number + 1))
        self._root = _merge(too_small, candidates)
        return best_fit and best_fit.key


def _split_treap(
    node: _Node | None, key: tuple[int, int]
) -> tuple[_Node | None, _Node | None]:
    """Split a treap into one with the keys less than `key` and one with the remaining keys."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, right = _split_treap(node.right, key)
        return node, right
    left, node.left = _split_treap(node.left, key)
    return left, node


def _merge(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge(left.right, right)
        return left
    right.left = _merge(left, right.left)
    return right
