"""Token counts of whole texts under a byte-level BPE vocabulary.

Texts are cut into pre-tokens, the distinct ones are held as ragged arrays and
merged rank by rank in step (``merging``), and the symbols that survive are
counted.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.memo import Memo
from obsflow.llm.merging import Merger, merge_pieces
from obsflow.llm.ragged import slices, sum_rows
from obsflow.sources.tables import read_table

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PRE_TOKEN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
# Texts are cut before every space; that splits a run of white space where one goes on behind
# the space.  Such texts, and those with special tokens or the mark used for cutting, stay whole.
UNUSUAL = r"[\s\v\x{85}\pZ] ([\s\v\x{85}\pZ]|$)|\x00|<\|"


class TokenCounter:
    """Counts the tokens of texts as the tokenizer file ``spec`` (its JSON) gives them."""

    def __init__(self, spec: str):
        self.merger = Merger(spec)
        special = [t["content"] for t in json.loads(spec)["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special)))
        self.pattern = regex.compile(PRE_TOKEN)
        self.memo = Memo(self.merge_units)

    def merge_units(self, units: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of strings without special tokens, end to end, and their offsets."""
        return merge_pieces(self.merger.merge, pa.array(map(self.pattern.findall, units.to_numpy(zero_copy_only=False)), pa.list_(pa.string())))

    def _count_whole(self, text: str) -> int:
        """Tokens of one text; a special token's string counts as that one token."""
        parts = self.special.split(text)
        return len(self.merge_units(pa.array(parts))[0]) + len(parts) - 1

    def count(self, texts: pa.StringArray) -> np.ndarray:
        """Tokens of each text of an array without nulls."""
        unusual = pc.match_substring_regex(texts, UNUSUAL)
        units = pc.split_pattern(pc.replace_substring(texts.filter(pc.invert(unusual)), " ", "\0 "), "\0")
        starts = units.offsets.to_numpy()
        out, whole = np.zeros(len(texts), np.int64), unusual.to_numpy(zero_copy_only=False)
        out[~whole] = sum_rows(self.memo.count(units.flatten()), starts - starts[0])
        out[whole] = [self._count_whole(t) for t in texts.filter(unusual).to_pylist()]
        return out


@lru_cache(maxsize=2)
def token_counter(spec: str) -> TokenCounter:
    """One counter for all tasks of a worker process."""
    return TokenCounter(spec)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Bytes and tokens of every text, one row per input row.

    A null or empty text has none.  Repeated rows and null ids are kept, other
    columns are ignored, and an empty table gives no rows.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(spec.value)
        for part in (s for b in batches for s in slices(b, "text")):
            n = pa.array(counter.count(part.column("text").cast(pa.string())))
            yield pa.record_batch([part.column("doc_id"), part.column("n_bytes"), n], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(text_column, F.lit(""))
    rows = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(counts, f"doc_id {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, root: str, limit: int = 1024) -> DataFrame:
    """Token count of every document, and whether it exceeds ``limit`` tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, root, "documents"), path).withColumn("over_limit", F.col("n_tokens") > limit)
