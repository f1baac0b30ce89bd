"""The best few rows per query, kept while batches stream through a task."""

from __future__ import annotations

import numpy as np


class BestRows:
    """Per slot the ``k`` highest scores seen so far, equal scores by ascending id."""

    def __init__(self, slots: int, k: int):
        self.k = k
        self.slot, self.score, self.id = (np.empty(0, np.int64) for _ in range(3))
        #: The score that a new row has to reach, per slot; the least integer while there is room.
        self.least = np.full(slots, np.iinfo(np.int64).min)

    def offer(self, slot: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        """Take rows into account; those below ``least`` can be left out beforehand."""
        slot, score, row_id = (np.concatenate(pair) for pair in (
            (self.slot, slot), (self.score, score), (self.id, row_id)))
        order = np.lexsort((row_id, ~score, slot))  # ~x falls as x grows and never overflows
        slot, score, row_id = slot[order], score[order], row_id[order]
        first = np.flatnonzero(np.diff(slot, prepend=-1))
        place = np.arange(len(slot)) - np.repeat(first, np.diff(first, append=len(slot)))
        self.slot, self.score, self.id = (x[place < self.k] for x in (slot, score, row_id))
        full = place == self.k - 1
        self.least[slot[full]] = score[full]
