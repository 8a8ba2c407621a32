"""Find maximal repeats among one anchor's segments using the LCP interval tree of an enhanced suffix array.

The suffixes that start at the anchor are sorted, and the longest common prefix (LCP) of each adjacent pair is
computed. A stack-based scan then visits every LCP interval bottom-up (Abouelhoda et al., "Replacing Suffix
Trees with Enhanced Suffix Arrays", 2004). Each interval's prefix is right-maximal. Because the array holds only
anchored suffixes, the prefix is then extended to the left, up to each position where the preceding bytes diverge.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple


class Segment(NamedTuple):
    """A text segment, its anchor offset, and whether the segment occurs more than once."""

    text: bytes
    anchor_at: int
    repeated: bool


class Repeat(NamedTuple):
    """A repeat from ``left`` bytes before the anchor offset to ``right`` after it; ``pieces`` holds segment indices."""

    left: int
    right: int
    pieces: set[int]


def common_prefix(a: bytes, b: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    length = min(len(a), len(b))
    if a == b:
        return length
    return (
        length
        - ((int.from_bytes(a[:length]) ^ int.from_bytes(b[:length])).bit_length() + 7)
        // 8
    )


def lcp_intervals(sorted_strings: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
    """Yield ``(depth, start, end)`` for each maximal range of two or more strings with an LCP of ``depth`` bytes."""
    stack = [(-1, 0)]
    for end, depth in enumerate(
        [*map(common_prefix, sorted_strings, sorted_strings[1:]), -1], start=1
    ):
        start = end - 1
        while depth < stack[-1][0]:
            closed_depth, start = stack.pop()
            yield closed_depth, start, end
        if depth > stack[-1][0]:
            stack.append((depth, start))


def _max_lcp_lengths(strings: Sequence[bytes]) -> list[int]:
    """Return the length of each string's longest common prefix with any other string."""
    max_lcp = [0] * len(strings)
    for index, next_index in pairwise(
        sorted(range(len(strings)), key=strings.__getitem__)
    ):
        max_lcp[next_index] = common_prefix(strings[index], strings[next_index])
        max_lcp[index] = max(max_lcp[index], max_lcp[next_index])
    return max_lcp


def maximal_repeats(segments: Sequence[Segment], min_length: int) -> Iterator[Repeat]:
    """Yield each anchored repeat of at least ``min_length`` bytes that would lose an occurrence if extended."""
    entries = sorted(
        (
            segment.text[segment.anchor_at :],
            segment.text[: segment.anchor_at][::-1],
            index,
        )
        for index, segment in enumerate(segments)
        for _ in range(1 + segment.repeated)
    )
    suffixes, reversed_prefixes, segment_indices = zip(*entries)
    max_left = _max_lcp_lengths(reversed_prefixes)
    for right, start, end in lcp_intervals(suffixes):
        candidates = [
            rank for rank in range(start, end) if max_left[rank] + right >= min_length
        ]
        candidates.sort(key=reversed_prefixes.__getitem__)
        for left, low, high in lcp_intervals(
            [reversed_prefixes[rank] for rank in candidates]
        ):
            if left + right < min_length:
                continue
            ranks = candidates[low:high]
            # Suffixes that all share a longer prefix were already reported for a deeper interval.
            if common_prefix(suffixes[min(ranks)], suffixes[max(ranks)]) == right:
                yield Repeat(left, right, {segment_indices[rank] for rank in ranks})
