"""Positions in UTF-8 texts, as code points and as bytes."""

from __future__ import annotations

import numpy as np


class MultibyteIndex:
    """Converts positions through the few characters that take more than one byte.

    Only these exceptions are recorded: where each starts and how many bytes beyond one all of them
    took so far. Between them both kinds of positions advance in step, so a lookup is a binary search
    and an addition, and plain ASCII costs no memory at all.
    """

    def __init__(self, data: np.ndarray):
        self.lead = np.flatnonzero(data >= 0xC0)
        extra = 1 + (data[self.lead] >= 0xE0).astype(np.int64) + (data[self.lead] >= 0xF0)
        self.excess = np.concatenate([np.zeros(1, np.int64), np.cumsum(extra)])
        self.point = self.lead - self.excess[:-1]

    def to_bytes(self, points: np.ndarray) -> np.ndarray:
        return points + self.excess[np.searchsorted(self.point, points)]

    def to_points(self, offsets: np.ndarray) -> np.ndarray:
        """``offsets`` must lie between characters."""
        return offsets - self.excess[np.searchsorted(self.lead, offsets)]
