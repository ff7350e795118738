"""Trees as balanced parentheses, with blocks of least and greatest excess for navigation."""

from __future__ import annotations

import numpy as np

BLOCK = 64


class Parentheses:
    """A forest written in preorder: a node opens a parenthesis, and closes it behind its last child.

    The excess at a place is the number of parentheses still open there. It
    changes by one from place to place, so a block whose least and greatest
    excess enclose a value has that value somewhere.
    """

    def __init__(self, depths: np.ndarray):
        """``depths``: how deep each node lies, in preorder."""
        nodes = len(depths)
        self.opens = 2 * np.arange(nodes) - depths
        self.bits = np.zeros(2 * nodes + int(nodes == 0), bool)
        self.bits[self.opens] = True
        self.excess = np.where(self.bits, 1, -1).cumsum()
        blocks = 1 << max(0, int(-(-len(self.bits) // BLOCK) - 1).bit_length())
        padded = np.full(blocks * BLOCK, self.excess[-1])
        padded[: len(self.excess)] = self.excess
        self.low, self.high = [padded.reshape(-1, BLOCK).min(1)], [padded.reshape(-1, BLOCK).max(1)]
        while len(self.low[-1]) > 1:
            self.low.append(self.low[-1].reshape(-1, 2).min(1))
            self.high.append(self.high[-1].reshape(-1, 2).max(1))

    def _holds(self, level: int, block: np.ndarray, value: np.ndarray) -> np.ndarray:
        return (self.low[level][block] <= value) & (value <= self.high[level][block])

    def _scan(self, at: np.ndarray, value: np.ndarray) -> np.ndarray:
        """First place from ``at`` to the end of its block where the excess is ``value``; -1 if there is none."""
        found = np.full(len(at), -1)
        going = np.arange(len(at))
        at = at.copy()
        while len(going):
            here = at[going] < len(self.excess)
            going = going[here]
            hit = self.excess[at[going]] == value[going]
            found[going[hit]] = at[going[hit]]
            going = going[~hit]
            at[going] += 1
            going = going[at[going] % BLOCK > 0]
        return found

    def find_close(self) -> np.ndarray:
        """Where each node's parenthesis closes: the next place with one open parenthesis less than at its start."""
        value = self.excess[self.opens] - 1 if len(self.opens) else np.empty(0, np.int64)
        block = self.opens // BLOCK
        # The place itself has a greater excess, so the scan may start there.
        found = self._scan(self.opens, value)
        far = np.flatnonzero(found < 0)
        block, value = block[far], value[far]
        level_found = np.full(len(far), -1)
        # Up, until the neighbour to the right holds the value; then down to its first such block.
        climbing = np.arange(len(far))
        for level in range(len(self.low) - 1):
            right = block[climbing] | 1
            hit = (block[climbing] % 2 == 0) & self._holds(level, right, value[climbing])
            level_found[climbing[hit]] = level
            block[climbing[hit]] = right[hit]
            climbing = climbing[~hit]
            block[climbing] //= 2
        for level in range(len(self.low) - 2, 0, -1):
            going = np.flatnonzero(level_found >= level)
            left = block[going] * 2
            block[going] = np.where(self._holds(level - 1, left, value[going]), left, left + 1)
        found[far] = self._scan(block * BLOCK, value)
        return found

    def leaf_pairs(self) -> np.ndarray:
        """Whether each node closes right behind its start."""
        return ~self.bits[self.opens + 1]
