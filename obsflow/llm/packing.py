"""Packing tokenized documents into fixed-length training sequences.

Whole windows of a long document become sequences of their own.  What remains
of every document is a length below the capacity; a bitset dynamic programme
over the remaining lengths finds the multiset that fills a window with the
least slack, and the counts read back from it are used as often as the stock
of lengths allows.  Each Spark partition packs its own rows, so nothing is
shuffled and at most a few windows per partition stay part-filled.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.ragged import slices
from obsflow.llm.word_tokens import word_tokenizer
from obsflow.sources.tables import read_table

CAPACITY = 4096
END_OF_DOCUMENT = 2

SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def fullest_window(stock: Counter[int], capacity: int) -> Counter[int]:
    """Lengths from ``stock`` that fill one window best, the longest among them.

    Bit ``i`` of ``reach`` says that some multiset sums to ``i``; each length's
    copies are added in powers of two, and the way back through the steps gives
    how many of each are used.
    """
    longest = max(stock)
    room, chosen = capacity - longest, Counter({longest: 1})
    reach, steps = 1, []
    for length in sorted((x for x in stock if x <= room), reverse=True):
        left = min(stock[length] - (length == longest), room // length)
        copies = 1
        while left > 0:
            copies = min(copies, left)
            steps.append((length, copies, reach))
            reach |= (reach << (length * copies)) & ((2 << room) - 1)
            left -= copies
            copies *= 2
        if reach >> room:
            break
    total = reach.bit_length() - 1
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += copies
            total -= length * copies
    return chosen


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Window number and offset of every length (1 to ``capacity``), and the number of windows."""
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(lengths, kind="stable")
    sizes, firsts, counts = np.unique(lengths[order], return_index=True, return_counts=True)
    stock = Counter(dict(zip(sizes.tolist(), counts.tolist(), strict=True)))
    following = dict(zip(sizes.tolist(), firsts.tolist(), strict=True))
    made = 0
    while stock:
        chosen = fullest_window(stock, capacity)
        times = min(stock[x] // n for x, n in chosen.items())
        windows, at = np.arange(made, made + times), 0
        for length, n in chosen.items():
            for _ in range(n):
                rows = order[following[length] : following[length] + times]
                window[rows], offset[rows] = windows, at
                following[length] += times
                at += length
            stock[length] -= n * times
            if not stock[length]:
                del stock[length]
        made += times
    return window, offset, made


def pack(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
         capacity: int = CAPACITY, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Cut every document into pieces and give each piece a place in a sequence.

    A document is its token ids plus ``end_id``; a null or empty text is that
    one id.  Every id lies in exactly one piece: full windows first, then the
    rest.  Repeated rows are packed as often as they occur, a null document id
    stays null, other columns are ignored, and an empty table gives no rows.
    Sequence ids are unique in the result.  ``ids_crc32`` is the checksum of a
    piece's ids as little-endian unsigned 32-bit integers.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = pa.schema([(name, pa.int64()) for name in (x.split()[0] for x in SCHEMA.split(", "))])

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(spec.value)
        pieces: list[tuple] = []
        for part in (s for b in batches for s in slices(b, "text")):
            ids, offsets = tokenizer.encode(part.column("text"))
            ids = ids.astype("<u4")
            for doc, a, b in zip(part.column("doc_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                for start in range(0, len(own), capacity):
                    piece = own[start : start + capacity]
                    pieces.append((doc, start, len(piece), zlib.crc32(piece.tobytes()), len(own)))
        if not pieces:
            return
        docs_, *numbers = zip(*pieces, strict=True)
        window, offset, _ = pack_lengths(np.array(numbers[1]), capacity)
        sequence = window + (TaskContext.get().partitionId() << 36)
        table = pa.table([pa.array(docs_, pa.int64()), *map(pa.array, numbers), pa.array(sequence), pa.array(offset)], schema=schema)
        yield from table.to_batches(max_chunksize=50_000)

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    return rows.mapInArrow(places, SCHEMA)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place every piece of every document in a sequence of at most 4096 tokens."""
    return pack(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
