"""Numpy helpers for ragged rows: one flat array of values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Row offsets (one more than rows) of rows with these lengths."""
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def take_rows(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen rows laid end to end, and their offsets."""
    lengths = offsets[rows + 1] - offsets[rows]
    out = offsets_of(lengths)
    at = np.arange(out[-1]) + np.repeat(offsets[rows] - out[:-1], lengths)
    return values[at], out


def sum_rows(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each row; empty rows give 0."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20, max_rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of at most ``max_rows`` rows whose text adds up to about ``max_bytes``.

    A single longer text makes a run of its own, so every text stays whole.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes, dtype=np.int64) // max_bytes
    cuts = np.flatnonzero(np.diff(run)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        for start in range(a, b, max_rows):
            yield batch.slice(start, min(max_rows, b - start))


def string_bytes(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array without nulls, and its offsets from 0."""
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    at = np.frombuffer(offsets, np.int64)[strings.offset : strings.offset + len(strings) + 1]
    if data is None or not len(at):
        return np.zeros(0, np.uint8), np.zeros(len(strings) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]
