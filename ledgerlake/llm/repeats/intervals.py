"""Stack-based bottom-up traversal of the LCP interval tree (Abouelhoda, Kurtz and Ohlebusch, 2004).

An LCP (longest common prefix) interval is a maximal range of sorted suffixes that share a prefix. The prefix cannot be
extended to the right, so it is a maximal repeat if the bytes preceding its suffixes also differ.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

# Left-context sentinel for suffixes that are preceded by different bytes or start a text.
DIVERSE = 0


@dataclass(slots=True)
class Interval:
    """An LCP interval: the suffixes ranked ``first_rank`` to ``last_rank``, which all start with ``prefix``.

    An interval that touches a boundary of the scanned slice is ``partial``, as it may continue in an adjacent slice.
    It aggregates only its complete children, so the partial intervals of all slices can be rescanned as leaves.
    """

    prefix: bytes
    first_rank: int
    last_rank: int
    occurrences: int
    first_doc: int
    left: int
    relay: bool
    partial: bool = False

    def absorb(self, child: Interval) -> None:
        """Merge a child, or an interval with the same prefix, into this interval."""
        if child.partial:
            self.partial = True
        elif not self.occurrences:
            self.first_rank, self.last_rank, self.occurrences = (
                child.first_rank,
                child.last_rank,
                child.occurrences,
            )
            self.first_doc, self.left, self.relay = (
                child.first_doc,
                child.left,
                child.relay,
            )
        else:
            self.first_rank = min(self.first_rank, child.first_rank)
            self.last_rank = max(self.last_rank, child.last_rank)
            self.occurrences += child.occurrences
            self.first_doc = min(self.first_doc, child.first_doc)
            self.left = self.left if self.left == child.left else DIVERSE
            self.relay |= child.relay

    def is_repeat(self) -> bool:
        """Return whether the prefix is a maximal repeat, or continues one that started beyond the horizon."""
        return self.occurrences > 1 and (self.left == DIVERSE or self.relay)


def common_prefix_length(first: bytes, second: bytes) -> int:
    """Return the length in bytes of the longest common prefix."""
    size = min(len(first), len(second))
    difference = int.from_bytes(first[:size]) ^ int.from_bytes(second[:size])
    return size - (difference.bit_length() + 7) // 8


def scan_intervals(
    leaves: Iterable[Interval], min_length: int, is_slice: bool
) -> Iterator[Interval]:
    """Yield every interval of the sorted suffixes with a prefix of at least ``min_length`` bytes, in post-order.

    The stack holds one path of the tree, so memory scales with the longest suffix rather than the number of suffixes.
    """
    stack: list[Interval] = []
    for index, leaf in enumerate(chain(leaves, [None])):
        if leaf is None and stack:
            stack[-1].partial |= is_slice
        lcp_length = (
            common_prefix_length(stack[-1].prefix, leaf.prefix) if stack and leaf else 0
        )
        while stack and len(stack[-1].prefix) > lcp_length:
            child = stack.pop()
            yield child
            if lcp_length >= min_length and (
                not stack or len(stack[-1].prefix) < lcp_length
            ):
                stack.append(
                    Interval(child.prefix[:lcp_length], 0, 0, 0, 0, DIVERSE, False)
                )
            if stack:
                stack[-1].absorb(child)
        if leaf is None:
            return
        if lcp_length == len(leaf.prefix):
            stack[-1].absorb(leaf)
        else:
            leaf.partial = is_slice and index == 0
            stack.append(leaf)
