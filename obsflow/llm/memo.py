"""Token ids of strings already seen by this worker, kept for the next batch."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from obsflow.llm.ragged import take_rows

Encoder = Callable[[pa.StringArray], tuple[np.ndarray, np.ndarray]]


class Memo:
    """Encodes each distinct string once and remembers strings of about ``limit`` bytes in all.

    When the memory is full it starts afresh, which costs time, never results.
    """

    def __init__(self, encode: Encoder, limit: int = 48 << 20):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.known: dict[str, int] = {}
        self.held = 0
        self.ids, self.offsets = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _rows(self, strings: pa.StringArray) -> np.ndarray:
        coded = strings.dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in words if w not in self.known]
        if new:
            # A string takes its characters and about 150 bytes as an object with its place.
            size = sum(map(len, new)) + 150 * len(new)
            if self.held and self.held + size > self.limit:
                self._clear()
                new = words
                size = sum(map(len, new)) + 150 * len(new)
            self.held += size
            ids, offsets = self.encode(pa.array(new, pa.string()))
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.offsets = np.concatenate([self.offsets, offsets[1:] + len(self.ids)])
            self.ids = np.concatenate([self.ids, ids])
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        return at[coded.indices.to_numpy(zero_copy_only=False)]

    def take(self, strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every string, end to end, and the strings' offsets."""
        rows = self._rows(strings)
        return take_rows(self.ids, self.offsets, rows)

    def count(self, strings: pa.StringArray) -> np.ndarray:
        """Number of ids of every string."""
        rows = self._rows(strings)
        return np.diff(self.offsets)[rows]
