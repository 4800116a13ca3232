"""Byte-pair merging of many short sequences at once, held as ragged numpy arrays.

The merge list comes from a tokenizer's JSON file.  In every step each sequence
applies its own lowest-ranked pair at all places where it occurs, which gives
the same symbols as merging one pair at a time: a pair made by a merge always
ranks behind that merge.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from obsflow.llm.ragged import offsets_of, string_bytes, take_rows

NO_MERGE = np.int32(2**31 - 1)


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class Merger:
    """Vocabulary and merges of one tokenizer, ready for array lookups."""

    def __init__(self, spec: str):
        model = json.loads(spec)["model"]
        self.vocab: dict[str, int] = model["vocab"]
        end = model.get("end_of_word_suffix") or ""
        letters = byte_characters()
        self.first = np.array([self.vocab[c] for c in letters], np.int32)
        self.last = np.array([self.vocab[c + end] for c in letters], np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        a, b, self.made = (np.array(x, np.int64) for x in zip(*((self.vocab[x], self.vocab[y], self.vocab[x + y]) for x, y in pairs), strict=True))
        self.made = self.made.astype(np.int32)
        # Open addressing: a power-of-two table at most an eighth full.
        self.bits = max(10, int(len(pairs) * 8).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_MERGE, np.int32)
        for rank, (key, slot) in enumerate(zip((a << 32 | b).tolist(), self._slots(a << 32 | b).tolist(), strict=True)):
            while self.keys[slot] not in (-1, key):
                slot = (slot + 1) & ((1 << self.bits) - 1)
            if self.keys[slot] == -1:
                self.keys[slot], self.ranks[slot] = key, rank

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, NO_MERGE where the pair never merges."""
        keys = left.astype(np.int64) << 32 | right
        slots = self._slots(keys)
        found, out = self.keys[slots], self.ranks[slots]
        other = np.flatnonzero((found != keys) & (found != -1))
        out[found != keys] = NO_MERGE
        while len(other):
            slots[other] = (slots[other] + 1) & ((1 << self.bits) - 1)
            found = self.keys[slots[other]]
            hit = found == keys[other]
            out[other[hit]] = self.ranks[slots[other[hit]]]
            other = other[~hit & (found != -1)]
        return out

    def merge(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of every word, end to end, and the words' offsets."""
        data, offsets = string_bytes(words)
        word = np.repeat(np.arange(len(words)), np.diff(offsets))
        symbols = self.first[data]
        ends = offsets[1:][np.diff(offsets) > 0] - 1
        symbols[ends] = self.last[data[ends]]
        ranks = np.full(len(symbols), NO_MERGE, np.int32)
        ranks[:-1] = self.rank(symbols[:-1], symbols[1:])
        ranks[ends] = NO_MERGE
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(word)])
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            live = lowest != NO_MERGE
            if not live.all():
                done.append((symbols[~live], word[~live]))
                symbols, word, ranks, lowest = symbols[live], word[live], ranks[live], lowest[live]
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == lowest)
            # In a run such as "aaa" the pairs overlap: take every other one from the left.
            run = np.r_[True, np.diff(at) != 1]
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0]
            symbols[at] = self.made[ranks[at]]
            ends = np.r_[word[1:] != word[:-1], True]
            ends[at] = ends[at + 1]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            moved = at - np.arange(len(at))
            symbols, word, ranks, ends = symbols[keep], word[keep], ranks[keep], ends[keep]
            for left in (moved, moved[moved > 0] - 1):
                inner = left[~ends[left]]
                ranks[left] = NO_MERGE
                ranks[inner] = self.rank(symbols[inner], symbols[inner + 1])
        if not done:
            return np.zeros(0, np.int32), np.zeros(len(words) + 1, np.int64)
        symbols, word = (np.concatenate(x) for x in zip(*done, strict=True))
        return symbols[np.argsort(word, kind="stable")], offsets_of(np.bincount(word, minlength=len(words)))


def merge_pieces(merge: Callable, pieces: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of every list of words, end to end, and the lists' offsets; ``merge`` gets each word once."""
    coded = pieces.flatten().dictionary_encode()
    ids, offsets = merge(coded.dictionary)
    flat, at = take_rows(ids, offsets, coded.indices.to_numpy(zero_copy_only=False))
    starts = pieces.offsets.to_numpy()
    return flat, at[starts - starts[0]]
