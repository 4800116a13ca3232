"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to integers.  A block of candidates keeps, for every
attribute, one bitmap per binary digit.  A query adds these slices, weighted by
its own digits, with bitmap arithmetic (full adders over whole bitmaps), which
yields the slices of all scores at once.  The best rows are selected from the
most significant slice downward, and rows that tie at the boundary are resolved
by id.  Queries and candidates both come in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow.sources.tables import read_table

CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 2048


class SlicedBlock:
    """Bitmaps of the attributes of one block of integer vectors."""

    def __init__(self, vectors: np.ndarray):
        self.rows = len(vectors)
        self.low = vectors.min(axis=0)
        raised = (vectors - self.low).T
        self.digits = [int(x.max()).bit_length() for x in raised]
        pad = -self.rows % 64
        self.full = np.packbits(np.r_[np.ones(self.rows, np.uint8), np.zeros(pad, np.uint8)]).view(np.uint64)
        self.slices = [[np.packbits(np.r_[(x >> b & 1).astype(np.uint8), np.zeros(pad, np.uint8)]).view(np.uint64) for b in range(n)] for x, n in zip(raised, self.digits, strict=True)]

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices of every row's inner product with ``query``, least first, less a constant.

        A negative factor uses the complement of a slice, which shifts all
        scores alike, so the order of rows stays.
        """
        levels: dict[int, list[np.ndarray]] = {}
        for factor, slices in zip(query.tolist(), self.slices, strict=True):
            for c in range(abs(factor).bit_length()):
                if abs(factor) >> c & 1:
                    for b, bits in enumerate(slices):
                        levels.setdefault(b + c, []).append(bits if factor > 0 else bits ^ self.full)
        out, level, carried = [], 0, np.zeros((0, len(self.full)), np.uint64)
        while level <= max(levels, default=-1) or len(carried):
            stack = np.concatenate([carried, *([np.stack(levels[level])] if level in levels else [])])
            carries = []
            while len(stack) > 2:
                n = len(stack) // 3
                a, b, c = stack[:n], stack[n : 2 * n], stack[2 * n : 3 * n]
                half = a ^ b
                carries.append((a & b) | (half & c))
                stack = np.concatenate([half ^ c, stack[3 * n :]])
            if len(stack) == 2:
                carries.append((stack[0] & stack[1])[None])
                stack = (stack[0] ^ stack[1])[None]
            out.append(stack[0] if len(stack) else np.zeros(len(self.full), np.uint64))
            carried = np.concatenate(carries) if carries else np.zeros((0, len(self.full)), np.uint64)
            level += 1
        return out

    def best(self, slices: list[np.ndarray], k: int) -> np.ndarray:
        """Rows that reach the k-th best score: all that tie with it are included."""
        sure, open_ = np.zeros_like(self.full), self.full
        for bits in reversed(slices):
            higher = sure | (open_ & bits)
            count = int(np.bitwise_count(higher).sum())
            if count > k:
                open_ = open_ & bits
            else:
                sure, open_ = higher, open_ & ~bits
                if count == k:
                    open_ = np.zeros_like(self.full)
                    break
        return np.flatnonzero(np.unpackbits((sure | open_).view(np.uint8))[: self.rows])


def _search_block(block: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best candidates of a block for each of its queries."""
    asked, rows = block[block["asks"]], block[~block["asks"]]
    out: list[tuple] = []
    if len(asked) and len(rows):
        vectors, ids = np.stack(rows["vector"].to_numpy()), rows["vec_id"].to_numpy()
        index = SlicedBlock(vectors)
        for query_id, query in zip(asked["vec_id"], asked["vector"], strict=True):
            at = index.best(index.scores(query), k + int((ids == query_id).sum()))
            at = at[ids[at] != query_id]
            score = vectors[at] @ query
            for i in np.lexsort((ids[at], -score))[:k]:
                out.append((query_id, ids[at][i], score[i]))
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")


def top_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """Each query's k highest integer inner products over all vectors but those with its own id.

    Both tables have ``vec_id`` and ``embedding``; components become
    ``floor(scale * x)``.  Vectors that are null or hold null or non-finite
    components take no part.  Equal scores go to the smaller id; repeated rows
    are separate candidates.  With fewer than k candidates all are returned,
    and empty tables give no rows.  Vectors need one common length.
    """
    def usable(df: DataFrame) -> DataFrame:
        whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        rows = df.where(F.col("vec_id").isNotNull() & F.coalesce(whole, F.lit(False)))
        return rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))

    rows, asked = usable(vectors), usable(queries)
    blocks = -(-rows.count() // CANDIDATE_BLOCK) or 1
    groups = -(-asked.count() // QUERY_BLOCK) or 1

    def dealt(df: DataFrame, asks: bool) -> DataFrame:
        own, n, others = ("g", groups, blocks) if asks else ("b", blocks, groups)
        df = df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
        return df.withColumn("b" if asks else "g", F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).select("g", "b", "vec_id", "vector", F.lit(asks).alias("asks"))

    pairs = dealt(rows, False).unionByName(dealt(asked, True)).repartition(blocks * groups, "g", "b")
    found = pairs.groupBy("g", "b").applyInPandas(lambda block: _search_block(block, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = read_table(spark, root, "embeddings")
    return top_vectors(vectors, vectors.where("vec_id % 20 = 0"))
