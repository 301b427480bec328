"""Proportionate-fair interleaving of sources into one output, after Baruah et al., "Proportionate Progress" (1996).

Block k (0-based) of a source with share w is released at slot floor(k / w) and is due before slot ceil((k + 1) / w).
Each slot takes the released block with the earliest deadline. Because the shares sum to 1, no slot is idle and no
deadline is missed, so after any t slots every source's block count differs from w * t by less than one.
"""

import heapq
from collections.abc import Iterator, Sequence

import numpy as np

_SLOTS_PER_ARRAY = 1_000_000


def window(block: int, weight: int, total: int) -> tuple[int, int]:
    """Return the release slot and deadline of a block from a source whose share is `weight / total`."""
    return block * total // weight, -(-(block + 1) * total // weight)


def earliest_deadline_first(
    weights: Sequence[int], start: int, end: int, members: Sequence[int] | None = None
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (stream, turn, release, deadline, slot) for a range of slots. Ranges can be computed independently.

    A stream groups `members` sources (one by default) that each have its weight and therefore the same windows. Its
    turn n is block `n // members` of member `n % members`. Ties go to the earlier stream, then the earlier member.
    """
    streams = list(zip(weights, members or [1] * len(weights)))
    total = sum(weight * num_members for weight, num_members in streams)
    turn_counts = _count_turns_before(start, streams, total)

    def get_next_turn(stream: int) -> tuple[int, int, int]:
        weight, num_members = streams[stream]
        return *window(turn_counts[stream] // num_members, weight, total), stream

    pending_heap = sorted(map(get_next_turn, range(len(streams))))
    ready_heap = []
    for slot in range(start, end):
        while pending_heap and pending_heap[0][0] <= slot:
            release, deadline, stream = heapq.heappop(pending_heap)
            heapq.heappush(ready_heap, (deadline, stream, release))
        deadline, stream, release = heapq.heappop(ready_heap)
        yield stream, turn_counts[stream], release, deadline, slot
        turn_counts[stream] += 1
        heapq.heappush(pending_heap, get_next_turn(stream))


def _count_turns_before(
    start: int, streams: Sequence[tuple[int, int]], total: int
) -> list[int]:
    """Count the slots assigned to each stream before `start`, without simulating the schedule slot by slot.

    Every block due by `start` has been scheduled. The remaining slots went to blocks whose windows are still open,
    in deadline order, subject to the capacity between their release and `start`.
    """
    turn_counts = [
        start * weight // total * num_members for weight, num_members in streams
    ]
    open_windows = sorted(
        (*window(start * weight // total, weight, total), stream, num_members)
        for stream, (weight, num_members) in enumerate(streams)
        if start * weight % total
    )
    if not open_windows:
        return turn_counts
    releases, deadlines, stream_ids, member_counts = zip(*open_windows)
    # Remaining capacity for open blocks from each release onwards.
    capacity = (
        start
        - sum(turn_counts)
        + _min_backlogs(releases, streams, total)
        - np.cumsum([0, *member_counts[:-1]])
    )
    for _, stream, i in sorted(zip(deadlines, stream_ids, range(len(stream_ids)))):
        num_scheduled = min(member_counts[i], int(capacity[: i + 1].min()))
        capacity[: i + 1] -= num_scheduled
        turn_counts[stream] += num_scheduled
    return turn_counts


def _min_backlogs(
    slots: Sequence[int], streams: Sequence[tuple[int, int]], total: int
) -> np.ndarray:
    """For ascending `slots`, return the minimum backlog of earlier blocks in each interval (previous slot, slot]."""
    minima = np.array([0, *[np.iinfo(np.int64).max] * (len(slots) - 1)])
    exact_dtype = np.int64 if (slots[-1] + 1) * total < 2**63 else object
    for chunk_start in range(slots[0], slots[-1], _SLOTS_PER_ARRAY):
        chunk_end = min(chunk_start + _SLOTS_PER_ARRAY, slots[-1])
        deltas = np.full(chunk_end - chunk_start, -1)
        backlog = -chunk_start
        for weight, num_members in streams:
            start_block = -(-chunk_start * weight // total)
            end_block = -(-chunk_end * weight // total)
            deltas[
                (
                    np.arange(start_block, end_block, dtype=exact_dtype)
                    * total
                    // weight
                    - chunk_start
                ).astype(np.int64)
            ] += num_members
            backlog += start_block * num_members
        np.minimum.at(
            minima,
            np.searchsorted(slots, np.arange(chunk_start, chunk_end), "right"),
            backlog + deltas.cumsum(),
        )
    # A source's backlog never exceeds one block, which also bounds the empty interval between equal slots.
    return np.minimum(minima, sum(num_members for _, num_members in streams))
