"""Encoding and decoding through a lexicon of frequent words.

The frequent words of a corpus are compiled into a minimal acyclic automaton:
words share prefixes and suffixes, and numbers on its edges add up to a word's
place in a table of token ids.  The automaton is one array in one file, which
every worker maps into memory.  Words that it doesn't hold are merged exactly.
"""

from __future__ import annotations

import io
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.memo import Memo
from obsflow.llm.ragged import slices, string_bytes, take_rows
from obsflow.llm.word_tokens import WordTokenizer
from obsflow.sources.tables import new_work_dir, read_table

LEAST_SHARE = 1e-5
LEXICON_WORDS = 50_000


def compile_automaton(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Minimal automaton of sorted distinct words.

    Gives edge keys (state * 256 + byte, ascending), their targets, the number
    of words each edge passes over, and which states end a word.  State 0 is
    the start.
    """
    register: dict[tuple, int] = {}
    states: list[tuple[bool, tuple]] = []
    path: list[list] = [[False, []]]  # open states: does a word end here, edges so far

    def close(depth: int) -> None:
        while len(path) > depth:
            end, edges = path.pop()
            state = (end, tuple(edges))
            if state not in register:
                register[state] = len(states)
                states.append(state)
            path[-1][1][-1] = (path[-1][1][-1][0], register[state])

    last = b""
    for word in words:
        shared = len(os.path.commonprefix([word, last]))
        close(shared + 1)
        for byte in word[shared:]:
            path[-1][1].append((byte, -1))
            path.append([False, []])
        path[-1][0] = True
        last = word
    close(1)
    states.append((path[0][0], tuple(path[0][1])))
    number = {len(states) - 1 - i: i for i in range(len(states))}  # the start becomes 0
    below = [0] * len(states)
    keys, targets, skips = [], [], []
    for i, (end, edges) in enumerate(states):
        passed = int(end)
        for byte, target in edges:
            keys.append(number[i] << 8 | byte)
            targets.append(number[target])
            skips.append(passed)
            passed += below[target]
        below[i] = passed
    order = np.argsort(np.array(keys, np.int64), kind="stable")
    ends = np.array([end for end, _ in reversed(states)], np.int32)
    return *(np.array(x, np.int32)[order] for x in (keys, targets, skips)), ends


class Lexicon:
    """A compiled lexicon, read from one flat array of 32-bit integers."""

    def __init__(self, data: np.ndarray):
        sizes = data[:6].tolist()
        parts = np.split(data[6 : 6 + sum(sizes)], np.cumsum(sizes)[:-1])
        self.keys, self.targets, self.skips, self.ends, self.offsets, self.ids = parts

    @staticmethod
    def build(words: list[str], tokenizer: WordTokenizer) -> np.ndarray:
        """The array for these words with their ids under ``tokenizer``."""
        words = sorted({w for w in words if w}, key=str.encode)
        ids, offsets = tokenizer.encode_chunks(pa.array(words, pa.string()))
        parts = [*compile_automaton([w.encode() for w in words]), offsets.astype(np.int32), ids]
        return np.concatenate([np.array([len(p) for p in parts], np.int32), *parts]).astype(np.int32)

    def find(self, words: pa.StringArray) -> np.ndarray:
        """Each word's place in the lexicon, -1 for words it doesn't hold."""
        data, offsets = string_bytes(words)
        sizes = np.diff(offsets)
        out = np.full(len(words), -1, np.int64)
        live, state, place, depth = np.arange(len(words)), np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), 0
        while len(live) and len(self.keys):
            over = sizes[live] == depth
            ended = over & (self.ends[state] == 1)
            out[live[ended]] = place[ended]
            live, state, place = live[~over], state[~over], place[~over]
            wanted = state << 8 | data[offsets[live] + depth]
            edge = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            held = self.keys[edge] == wanted
            live, edge, place, depth = live[held], edge[held], place[held], depth + 1
            state, place = self.targets[edge].astype(np.int64), place + self.skips[edge]
        return out


class LexiconEncoder(WordTokenizer):
    """Encodes frequent words by the lexicon and merges the others."""

    def __init__(self, spec: str, path: str):
        super().__init__(spec)
        self.lexicon = Lexicon(np.load(path, mmap_mode="r"))
        self.memo = Memo(self.look_up)

    def look_up(self, chunks: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every chunk, end to end, and their offsets."""
        place = self.lexicon.find(chunks)
        known = place >= 0
        ids, offsets = take_rows(self.lexicon.ids, self.lexicon.offsets.astype(np.int64), place[known])
        merged, at = self.encode_chunks(chunks.filter(pa.array(~known)))
        rows = np.empty(len(chunks), np.int64)
        rows[known], rows[~known] = np.arange(known.sum()), known.sum() + np.arange((~known).sum())
        return take_rows(np.concatenate([ids, merged]), np.concatenate([offsets, at[1:] + len(ids)]), rows)


@lru_cache(maxsize=1)
def lexicon_encoder(spec: str, name: str) -> LexiconEncoder:
    """One encoder for all tasks of a worker process."""
    return LexiconEncoder(spec, SparkFiles.get(name))


def frequent_words(docs: DataFrame, spec, share: float = LEAST_SHARE, most: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words, from counts over all texts.

    A word with at least ``share`` of all words has that share in some
    partition, so each partition reports only such words: at most 1 / share.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, held = WordTokenizer(spec.value), pa.table({"word": pa.array([], pa.string()), "n": pa.array([], pa.int64())})
        for part in (s for b in batches for s in slices(b, "text")):
            found = pc.value_counts(tokenizer.chunks(part.column("text")).flatten())
            new = pa.table({"word": found.field("values"), "n": found.field("counts")})
            held = pa.concat_tables([held, new]).group_by("word", use_threads=False).aggregate([("n", "sum")]).rename_columns(["word", "n"])
        least = share * (pc.sum(held["n"]).as_py() or 0)
        yield from held.filter(pc.greater_equal(held["n"], least)).to_batches()

    counted = docs.select("text").mapInArrow(count, "word string, n long").where("octet_length(word) BETWEEN 1 AND 64")
    return [r.word for r in counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most).collect()]


def publish_lexicon(spark: SparkSession, data: np.ndarray) -> str:
    """Store the array in the shared folder and hand it to all executors; gives the file's name."""
    buffer, name = io.BytesIO(), f"lexicon-{uuid.uuid4().hex}.npy"
    np.save(buffer, data)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{new_work_dir(spark, 'lexicon')}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(buffer.getvalue()))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def encode(docs: DataFrame, tokenizer_path: str, read_back: bool = False) -> DataFrame:
    """``doc_id`` and the token ids of every text, as little-endian unsigned 32-bit integers.

    With ``read_back`` the rows also have the text that the ids stand for, as
    :func:`decode` gives it, without a second step and its workers.
    Null or empty text has no ids.  Repeated rows and null document ids are
    kept, other columns are ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        text = f.read()
    spec = spark.sparkContext.broadcast(text)
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    name = publish_lexicon(spark, Lexicon.build(frequent_words(rows, spec), WordTokenizer(text)))

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = lexicon_encoder(spec.value, name)
        for part in (s for b in batches for s in slices(b, "text")):
            flat, offsets = encoder.encode(part.column("text"))
            data = pa.py_buffer(flat.astype("<u4").tobytes())
            binary = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer((4 * offsets).astype(np.int32).tobytes()), data])
            columns = {"doc_id": part.column("doc_id"), "ids": binary}
            if read_back:
                columns["decoded"] = pa.array([encoder.decode(flat[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.string())
            yield pa.record_batch(list(columns.values()), list(columns))

    return rows.mapInArrow(ids, "doc_id long, ids binary" + ", decoded string" * read_back)


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """The rows of ``encode`` with the text that their ids stand for as ``decoded``."""
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = encoded.sparkSession.sparkContext.broadcast(f.read())

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(spec.value)
        for part in (s for b in batches for s in slices(b, "ids")):
            decoded = [tokenizer.decode(np.frombuffer(x.as_buffer(), "<u4")) for x in part.column("ids")]
            yield pa.record_batch([*part.columns, pa.array(decoded, pa.string())], [*part.schema.names, "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(texts, "doc_id long, ids binary, decoded string")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = encode(read_table(spark, root, "documents"), path, read_back=True)
    return found.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
