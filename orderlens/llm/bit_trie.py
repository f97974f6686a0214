"""Pairs of 64-bit values that differ in few bits, by descending a binary trie against itself."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Node pairs that are held at once; further ones wait, so memory stays bounded.
OPEN_PAIRS = 1 << 19


class Trie:
    """Sorted values seen as a binary trie: a node is a range of values with a common prefix."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.ones: dict[int, np.ndarray] = {}

    def middle(self, depth: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Where the values whose next bit is 1 begin."""
        if depth not in self.ones:
            bits = (self.values >> np.uint64(63 - depth)) & np.uint64(1)
            self.ones[depth] = np.concatenate([[0], np.cumsum(bits, dtype=np.int64)])
        count = self.ones[depth]
        return high - (count[high] - count[low])


def near_pairs(
    left: np.ndarray,
    right: np.ndarray | None,
    max_bits: int,
    head: int,
    head_bits: int,
    found: Callable[[np.ndarray, np.ndarray], None],
) -> None:
    """Hand to `found` the positions of all pairs that differ in at most `max_bits` bits,
    at most `head_bits` of them among the first `head` bits.

    left, right: sorted distinct uint64 values; without right, left is joined with itself and
    each pair comes once. Two nodes descend together, one bit at a time, and carry the number
    of bits in which their prefixes differ; a pair of nodes over its budget is dropped with all
    that lies below it.
    """
    same = right is None
    a, b = Trie(left), Trie(left if same else right)
    if same:
        b = a
    start = [np.array([x]) for x in (0, len(left), 0, len(b.values), 0)]
    waiting = [(0, start)] if len(left) and len(b.values) else []
    while waiting:
        depth, (a0, a1, b0, b1, differ) = waiting.pop()
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            x, y = a0[single], b0[single]
            bits = a.values[x] ^ b.values[y]
            near = np.bitwise_count(bits) <= max_bits
            near &= np.bitwise_count(bits >> np.uint64(64 - head)) <= head_bits
            if same:
                near &= x != y
            if near.any():
                found(x[near], y[near])
            a0, a1, b0, b1, differ = (v[~single] for v in (a0, a1, b0, b1, differ))
        if not len(a0):
            continue
        if len(a0) > OPEN_PAIRS:
            half = len(a0) // 2
            waiting += [(depth, [v[i] for v in (a0, a1, b0, b1, differ)]) for i in (slice(half), slice(half, None))]
            continue
        am, bm = a.middle(depth, a0, a1), b.middle(depth, b0, b1)
        other = differ + 1
        children = [(a0, am, b0, bm, differ), (am, a1, bm, b1, differ), (a0, am, bm, b1, other), (am, a1, b0, bm, other)]
        if same:  # a node against itself: its two mixed pairs of children are the same one
            twin = (a0 == b0) & (a1 == b1)
            children[3] = tuple(v[~twin] for v in children[3])
        budget = head_bits if depth < head else max_bits
        low, high, low2, high2, differ = (np.concatenate(v) for v in zip(*children, strict=True))
        go = (low < high) & (low2 < high2) & (differ <= budget)
        if go.any():
            waiting.append((depth + 1, [v[go] for v in (low, high, low2, high2, differ)]))
