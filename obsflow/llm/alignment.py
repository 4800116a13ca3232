"""How the tokens of two tokenizers line up over a corpus.

Both tokenizers cut the same bytes.  Where tokens of both end at one byte they
are linked, and the texts fall into groups between these places.  How often two
token ids are linked is counted over the whole corpus:

1. Each batch of documents is tokenized once.  Its records (pair of ids,
   document, times) are partitioned by the second tokenizer's id and stored as
   runs, sorted and compressed with zstd, in the shared folder.
2. The runs' pair counts are merged with a heap, in every task first and then
   per partition.  The order puts all pairs of one id of the second tokenizer
   side by side, so its highest count is known as soon as they have passed.
3. The runs are read once more and each record brings its pair's count back to
   its document.  Documents never leave their run, so nothing is shuffled.

Linked tokens end together, so one is a suffix of the other.  There are thus at
most as many pairs as the vocabularies have bytes, some hundred thousand
whatever the corpus, and the table of counts can be sent to every task.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import merge
from itertools import groupby

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.merging import byte_characters
from obsflow.llm.ragged import offsets_of, slices, take_rows
from obsflow.llm.token_counts import PRE_TOKEN, SPACE
from obsflow.sources.tables import new_work_dir, read_table

RADIX = 64
OPEN_RUNS = 64
MEMORY_BYTES = 192 << 20

# A space that both tokenizers cut before: no space stands before it, and no other white space on both sides.
CUT = regex.compile(rf"(?<=[^{SPACE}])(?= )|(?<=[^ ])(?= [^{SPACE}])")
SPACES = re.compile(f"[{SPACE}][{SPACE}]")
SPACES_MEET = re.compile(rf" [{SPACE}]|[{SPACE}] ")

DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long"


class Aligner:
    """Links of two tokenizers' tokens, worked out once per distinct word."""

    def __init__(self, byte_spec: str, piece_model: bytes):
        of_character = {c: b for b, c in enumerate(byte_characters())}
        spec = json.loads(byte_spec)
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(map(of_character.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.bytes_tokenizer = tiktoken.Encoding("bytes", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
        self.a_sizes = [0] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_sizes[i] = len(token)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        n = self.pieces.get_piece_size()
        names = map(self.pieces.id_to_piece, range(n))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.b_sizes = list(map(len, self.b_bytes))
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.held = 0
        self.groups: list[str | None] = []
        self.a_counts: list[int] = []
        self.b_counts: list[int] = []
        self.links, self.ends = array("q"), array("q", [0])

    def _learn(self, words: list[str]) -> None:
        """Tokenizes words, which begin with a space; ``groups`` gets None where the tokens aren't a word's bytes."""
        for word, b in zip(words, self.pieces.encode([w[1:] for w in words], num_threads=1), strict=True):
            a = self.bytes_tokenizer.encode_ordinary(word)
            if word == " ":  # the library gives no tokens for an empty text, yet a space within one is a token
                b = [self.pieces.piece_to_id("▁")]
            groups = None
            if b"".join([self.b_bytes[i] for i in b]) == word.encode():
                groups = self._link(a, b)
            self.known[word] = len(self.groups)
            self.groups.append(groups)
            self.a_counts.append(len(a))
            self.b_counts.append(len(b))
            self.ends.append(len(self.links))
            self.held += 300 + len(word) + len(groups or "")

    def _link(self, a: list[int], b: list[int]) -> str:
        """The groups of one word as text; adds its links."""
        groups, i, j, from_i, from_j = [], 0, 0, 0, 0
        x, y = self.a_sizes[a[0]], self.b_sizes[b[0]]
        while True:
            if x < y:
                i += 1
                x += self.a_sizes[a[i]]
            elif y < x:
                j += 1
                y += self.b_sizes[b[j]]
            else:
                self.links.append(b[j] << 32 | a[i])
                i, j = i + 1, j + 1
                groups.append(",".join(map(str, a[from_i:i])) + "|" + ",".join(map(str, b[from_j:j])))
                if i == len(a):
                    return ";".join(groups)
                from_i, from_j = i, j
                x, y = x + self.a_sizes[a[i]], y + self.b_sizes[b[j]]

    def align(self, texts: list[str | None]) -> tuple[list[tuple], np.ndarray, np.ndarray]:
        """Per text its counts and the digest of its groups; all links end to end, and the texts' offsets.

        Words stay known for the next batch until they take ``MEMORY_BYTES``.
        """
        if self.held > MEMORY_BYTES:
            self._forget()
        rows, words, sizes = [], [], []
        for text in texts:
            parts = cut(text) if text else []
            self._learn([w for w in dict.fromkeys(parts) if w not in self.known])
            own = list(map(self.known.__getitem__, parts))
            groups = list(map(self.groups.__getitem__, own))
            if not own or None in groups:
                rows.append((0, 0, 0, ""))
                sizes.append(0)
                continue
            joined = ";".join(groups)
            counts = [sum(map(x.__getitem__, own)) for x in (self.a_counts, self.b_counts)]
            rows.append((*counts, joined.count("|"), hashlib.sha256(joined.encode()).hexdigest()))
            words += own
            sizes.append(len(own))
        flat, at = take_rows(np.array(self.links, np.int64), np.array(self.ends, np.int64), np.array(words, np.int64))
        return rows, flat, at[offsets_of(np.array(sizes, np.int64))]


def cut(text: str) -> list[str]:
    """A space and the text, cut before spaces where neither tokenizer has a token across."""
    if text[0] == " " or (SPACES.search(text) and SPACES_MEET.search(text)):
        return CUT.split(" " + text)
    return [" " + word for word in text.split(" ")]


@lru_cache(maxsize=1)
def aligner(byte_spec: str, piece_model: bytes) -> Aligner:
    """One aligner for all tasks of a worker process."""
    return Aligner(byte_spec, piece_model)


def pack_run(*columns: np.ndarray) -> bytes:
    """Integer columns as one compressed run; the first is ascending and stored as steps."""
    first = np.diff(columns[0], prepend=0)
    sizes = np.array([len(columns), *map(len, columns)], np.int64)
    return zstandard.compress(b"".join(x.astype(np.int64).tobytes() for x in (sizes, first, *columns[1:])), 1)


def open_run(run: bytes) -> list[np.ndarray]:
    """The columns that ``pack_run`` was given."""
    data = np.frombuffer(zstandard.decompress(run), np.int64)
    first, *rest = np.split(data[1 + data[0] :], np.cumsum(data[1 : data[0]]))
    return [np.cumsum(first), *rest]


def merge_counts(runs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Ascending pairs of all runs and their summed counts, by a k-way merge."""
    streams = [zip(*(x.tolist() for x in open_run(run)), strict=True) for run in runs]
    summed = [(pair, sum(n for _, n in same)) for pair, same in groupby(merge(*streams), key=lambda entry: entry[0])]
    pairs, counts = zip(*summed, strict=True) if summed else ((), ())
    return np.array(pairs, np.int64), np.array(counts, np.int64)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges the count runs of every partition number; a few at a time are open."""
    waiting: dict[int, list[bytes]] = {}
    for batch in batches:
        for part, run in zip(batch.column("part").to_pylist(), batch.column("run").to_pylist(), strict=True):
            runs = waiting.setdefault(part, [])
            runs.append(run)
            if len(runs) == OPEN_RUNS:
                waiting[part] = [pack_run(*merge_counts(runs))]
    for part, runs in waiting.items():
        yield pa.record_batch([pa.array([part], pa.int32()), pa.array([pack_run(*merge_counts(runs))], pa.binary())], ["part", "run"])


def _store_runs(docs: DataFrame, byte_spec: str, piece_model: bytes, path: str) -> DataFrame:
    """One row per batch of documents: their own figures, and per partition the pair counts and the records."""
    shared = docs.sparkSession.sparkContext.broadcast((byte_spec, piece_model))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = aligner(*shared.value)
        for part in (s for b in batches for s in slices(b, "text")):
            rows, links, offsets = tokens.align(part.column("text").to_pylist())
            n_a, n_b, n_groups, digests = zip(*rows, strict=True)
            doc = np.repeat(np.arange(len(rows)), np.diff(offsets))
            # One record per pair and document, in the order of partition, pair and document.
            pairs, pair = np.unique(links, return_inverse=True)
            records, times = np.unique(pair * len(rows) + doc, return_counts=True)
            pair, doc = np.divmod(records, len(rows))
            bounds = np.searchsorted(pair, np.arange(len(pairs) + 1))
            counts = np.add.reduceat(times, bounds[:-1]) if len(pairs) else times
            side = (pairs >> 32) % RADIX
            count_runs, record_runs = [], []
            for i in range(RADIX):
                own = np.flatnonzero(side == i)
                at, _ = take_rows(np.arange(len(records)), bounds, own)
                count_runs.append(pack_run(pairs[own], counts[own]))
                record_runs.append(pack_run(pairs[own], np.diff(bounds)[own], doc[at], times[at]))
            links_per_doc = np.diff(offsets).tolist()
            documents = [dict(zip(("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"), x, strict=True))
                         for x in zip(part.column("doc_id").to_pylist(), n_a, n_b, n_groups, links_per_doc, digests, strict=True)]
            yield pa.RecordBatch.from_pylist([{"documents": documents, "counts": count_runs, "records": record_runs}], schema=schema)

    fields = [(name, pa.int64()) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
    schema = pa.schema([("documents", pa.list_(pa.struct([*fields, ("groups_sha256", pa.string())]))),
                        ("counts", pa.list_(pa.binary())), ("records", pa.list_(pa.binary()))])
    found = docs.mapInArrow(runs, f"documents array<struct<{DOCUMENT.replace(' ', ':').replace(',:', ',')},groups_sha256:string>>, counts array<binary>, records array<binary>")
    found.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How the tokens of every document line up, and how usual their links are.

    ``byte_tokenizer`` is a byte-level vocabulary (.json), ``piece_tokenizer`` a
    sentencepiece model; both read a space and the text, in which the strings of
    special tokens are plain text.  Per row of ``docs``: its id, the numbers of
    tokens ``n_a`` and ``n_b``, of groups and links, ``n_best`` (links whose
    count is the highest of their second id, ties included), ``count_sum`` (the
    links' counts added up) and a digest of the groups.

    Null and empty texts have no tokens, nor have texts whose tokens don't give
    their bytes back: all figures are 0 and the digest is empty.  Repeated rows
    count as often as they occur, null ids stay null, other columns are ignored,
    and an empty table gives no rows.
    """
    spark = docs.sparkSession
    with open(byte_tokenizer, encoding="utf-8") as f:
        spec = f.read()
    with open(piece_tokenizer, "rb") as f:
        model = f.read()
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    runs = _store_runs(rows, spec, model, f"{new_work_dir(spark, 'alignment')}/runs")

    parts = runs.select(F.posexplode("counts").alias("part", "run")).mapInArrow(_merged, "part int, run binary")
    merged = parts.groupBy("part").applyInArrow(_merged, "part int, run binary").collect()
    tables = {}
    for part, run in merged:
        pairs, counts = open_run(run)
        # Pairs of one second id are neighbours.
        heads = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
        best = np.repeat(np.maximum.reduceat(counts, heads), np.diff([*heads, len(pairs)])) if len(pairs) else counts
        tables[part] = pairs, counts, counts == best
    shared = spark.sparkContext.broadcast(tables)

    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for documents, records in zip(batch.column("documents"), batch.column("records"), strict=True):
                own = documents.values
                n_best, count_sum = np.zeros(len(own), np.int64), np.zeros(len(own), np.int64)
                for part, run in enumerate(records):
                    pairs, sizes, doc, times = open_run(run.as_py())
                    known, counts, best = shared.value[part]
                    at = np.repeat(np.searchsorted(known, pairs), sizes)
                    np.add.at(count_sum, doc, times * counts[at])
                    np.add.at(n_best, doc, times * best[at])
                columns = dict(zip((own.type.field(i).name for i in range(own.type.num_fields)), own.flatten(), strict=True))
                columns |= {"n_best": pa.array(n_best), "count_sum": pa.array(count_sum)}
                yield pa.record_batch([columns[name] for name in names], names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return runs.select("documents", "records").mapInArrow(figures, f"{DOCUMENT}, n_best long, count_sum long, groups_sha256 string") \
        .withColumnRenamed("doc_id", id_column)


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Links between a byte-level and a piece tokenizer's tokens, for every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
