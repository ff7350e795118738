"""Suffix arrays and common prefixes in numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in sorted order, by Larsson-Sadakane refinement.

    Suffixes are sorted by their first bytes, then only groups that are still
    tied are sorted again by the rank of what follows, twice as far each time.
    """
    n, step = len(text), 7
    padded = np.concatenate([text.astype(np.int64) + 1, np.zeros(step, np.int64)])
    key = np.zeros(n, np.int64)
    for i in range(step):
        key = key * 258 + padded[i : i + n]
    order = np.argsort(key)
    key = key[order]
    start = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    rank = np.zeros(n + 1, np.int64)  # a group's rank is its first place; past the end ranks lowest
    rank[n] = -1
    rank[order] = np.repeat(start, np.diff(np.append(start, n)))
    tied = np.flatnonzero(np.repeat(np.diff(np.append(start, n)) > 1, np.diff(np.append(start, n))))
    while len(tied):
        suffixes = order[tied]
        group, follow = rank[suffixes], rank[np.minimum(suffixes + step, n)]
        by = np.argsort(group * (n + 2) + follow)
        suffixes, group, follow = suffixes[by], group[by], follow[by]
        order[tied] = suffixes
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (follow[1:] != follow[:-1])])
        start = np.flatnonzero(new)
        sizes = np.diff(np.append(start, len(tied)))
        rank[suffixes] = np.repeat(tied[start], sizes)
        tied, step = tied[np.repeat(sizes > 1, sizes)], step * 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Length that each place of ``order`` shares with the one before, by Kasai's rule.

    A suffix shares at least one byte less with its neighbour than the suffix
    one byte to its left did. The rule runs along all pieces of the text, which
    begin at ``starts``, at the same time.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    # Eight bytes from each position, the first one lowest, are compared at a time.
    eight = np.lib.stride_tricks.sliding_window_view(np.append(text, np.zeros(8, np.uint8)), 8)[: n + 1].copy().view("<u8")[:, 0]
    shared = np.zeros(n, np.int64)
    at, end = starts.copy(), np.append(starts[1:], n)
    length = np.zeros(len(starts), np.int64)
    while len(at):
        other = before[at]
        length = np.where(other < 0, 0, np.maximum(length - 1, 0))
        grow, most = np.flatnonzero(other >= 0), n - np.maximum(at, other)
        while len(grow):
            differ = eight[at[grow] + length[grow]] ^ eight[other[grow] + length[grow]]
            equal = np.bitwise_count((differ & -differ) - np.uint64(1)) >> 3
            length[grow] = np.minimum(length[grow] + equal, most[grow])
            grow = grow[(equal == 8) & (length[grow] < most[grow])]
        shared[at] = length
        at = at + 1
        go = at < end
        at, end, length = at[go], end[go], length[go]
    return shared[order]
