"""Similarity join of documents on the Jaccard index of their word n-grams.

The n-grams of all documents stand in one global order, rare ones first.  Two
sets that are similar enough share an n-gram among the first fifth of each, and
this prefix gives the candidate pairs.  The order is then cut into fragments:
each fragment counts the n-grams that a pair shares in it, and the counts are
summed per pair.

Groups of copies stay cheap.  Equal sets are joined as one; members of a large
group are first compared with two of them only, and all remaining pairs are
looked at only across the components that this leaves.  Before any exact count,
a pair must pass a bound that can't lose a link: every set carries one parity
bit for each of 2048 classes of n-grams, and two sets differ in at least as
many n-grams as in parity bits.  Larger sets fill so few classes evenly, so they
carry a second row of bits that grows with the set.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow.llm.components import connected_components
from obsflow.llm.ragged import offsets_of, slices, string_bytes
from obsflow.sources.tables import new_work_dir, read_table

SHINGLE = 5
PERCENT = 80
COUNTERS = 1 << 20
PARITY_WORDS = 32
FRAGMENTS = 16
CHUNK = 1 << 14


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(words: pa.StringArray) -> np.ndarray:
    """64-bit hash of every word, from its bytes taken eight at a time."""
    data, offsets = string_bytes(words)
    # Eight bytes from any position on, as one integer.
    eights = np.ndarray(len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    keep = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    sizes, starts = np.diff(offsets), offsets[:-1]
    out = _mix((eights[starts] & keep[np.minimum(sizes, 8)]) + sizes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    live, at = np.flatnonzero(sizes > 8), 8
    while len(live):
        part = eights[starts[live] + at] & keep[np.minimum(sizes[live] - at, 8)]
        out[live] = _mix(out[live] * np.uint64(0x100000001B3) + part)
        at += 8
        live = live[sizes[live] > at]
    return out


def shingles(texts: pa.StringArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of every text in their order, repeats included, and the texts' offsets.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer
    words than ``size`` has its whole sequence as one n-gram, one without words
    has none.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    words = lists.flatten()
    filled = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    starts = lists.offsets.to_numpy()
    bounds = offsets_of(filled)[starts - starts[0]]
    counts = np.diff(bounds)
    hashes = np.concatenate([_word_hashes(words)[filled], np.zeros(size, np.uint64)])
    sums = np.zeros(len(hashes) - size, np.uint64)
    for k in range(size):
        sums += hashes[k : k + len(sums)] * np.uint64(2 * k * 0x5851F42D4C957F2D + 1 & (1 << 64) - 1)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    short = np.flatnonzero((counts > 0) & (counts < size))
    for i in short.tolist():
        own = hashes[bounds[i] : bounds[i + 1]]
        sums[bounds[i]] = sum((int(h) * (2 * k * 0x5851F42D4C957F2D + 1) for k, h in enumerate(own)), len(own)) & (1 << 64) - 1
    place = np.arange(len(sums)) - np.repeat(bounds[:-1], counts)
    return _mix(sums[place < np.repeat(made, counts)]), offsets_of(made)


def shingle_sets(texts: pa.StringArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of every text, sorted within it, and the texts' offsets."""
    grams, offsets = shingles(texts, size)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        grams[a:b].sort()
    fresh = np.ones(len(grams), bool)
    fresh[1:] = grams[1:] != grams[:-1]
    fresh[offsets[:-1][np.diff(offsets) > 0]] = True
    return grams[fresh], offsets_of(fresh)[offsets]


def _frequency_classes(docs: DataFrame, size: int) -> np.ndarray:
    """How common the n-grams of each of 2^20 hash classes are: 0 for most, then by doublings.

    Every partition counts all its n-grams in one array of fixed size; only the
    summed array, a few megabytes whatever the input, reaches the driver.  It
    decides the order of n-grams, and so the speed, but never a result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int32)
        for part in (s for b in batches for s in slices(b, "text")):
            grams, _ = shingles(part.column("text"), size)
            total += np.bincount((grams >> np.uint64(44)).astype(np.int64), minlength=COUNTERS).astype(np.int32)
        chunks = [total[a : a + CHUNK].tobytes() for a in range(0, COUNTERS, CHUNK)]
        yield pa.record_batch([pa.array(range(len(chunks)), pa.int32()), pa.array(chunks, pa.binary())], ["chunk", "counts"])

    def add(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CHUNK, np.int64)
        for batch in parts:
            for counts in batch.column("counts"):
                total += np.frombuffer(counts.as_buffer(), np.int32)
        yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["chunk", "counts"])

    counted = docs.select("text").mapInArrow(count, "chunk int, counts binary")
    rows = counted.groupBy("chunk").applyInArrow(add, "chunk int, counts binary").collect()
    total = np.concatenate([np.frombuffer(r.counts, np.int64) for r in sorted(rows)] or [np.zeros(COUNTERS, np.int64)])
    usual = total.mean() + 4 * total.mean() ** 0.5 + 8
    return np.ceil(np.log2(np.maximum(total / usual, 1))).astype(np.uint8)


def _describe(docs: DataFrame, classes: np.ndarray, size: int, percent: int) -> DataFrame:
    """Per document: set size, a digest of the set, parity bits and the prefix in global order.

    ``fine`` has at least one parity bit per n-gram; it is null where ``parity`` has that already.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classes)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The counters of parity bits take 16 KB a row.
        for part in (s for b in batches for s in slices(b, "text", max_rows=1024)):
            grams, offsets = shingle_sets(part.column("text"), size)
            sizes = np.diff(offsets)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            bits = PARITY_WORDS * 64
            flips = np.bincount(owner * bits + (grams % np.uint64(bits)).astype(np.int64), minlength=len(sizes) * bits) & 1
            parity = np.packbits(flips.astype(np.uint8).reshape(-1, bits), axis=1).view("<i8")
            fine: list[np.ndarray | None] = [None] * len(sizes)
            for i in np.flatnonzero(sizes > bits).tolist():
                many = 1 << int(sizes[i] - 1).bit_length()
                odd = np.bincount((grams[offsets[i] : offsets[i + 1]] % np.uint64(many)).astype(np.int64), minlength=many) & 1
                fine[i] = np.packbits(odd.astype(np.uint8)).view("<i8")
            rank = shared.value[(grams >> np.uint64(44)).astype(np.int64)]
            order = np.arange(len(grams))
            for i in np.unique(owner[rank > 0]).tolist():
                own = slice(offsets[i], offsets[i + 1])
                order[own] = offsets[i] + np.argsort(rank[own], kind="stable")
            prefix = np.where(sizes > 0, sizes - -(-sizes * percent // 100) + 1, 0)
            in_prefix = np.arange(len(grams)) - offsets[owner] < prefix[owner]
            data = grams.tobytes()
            digests = [hashlib.blake2b(data[8 * a : 8 * b], digest_size=16).digest() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            yield pa.record_batch(
                [
                    part.column("doc_id"), pa.array(sizes), pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * PARITY_WORDS), pa.array(parity.reshape(-1))),
                    pa.array(fine, pa.list_(pa.int64())),
                    pa.ListArray.from_arrays(pa.array(offsets_of(prefix).astype(np.int32)), pa.array(grams[order][in_prefix].view(np.int64))),
                ],
                ["doc_id", "n_shingles", "digest", "parity", "fine", "prefix"],
            )

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, digest binary, parity array<long>, fine array<long>, prefix array<long>")


def _may_link(a: str, b: str, percent: int) -> Column:
    """False only for pairs whose sizes or parity bits rule the similarity out."""
    apart = " + ".join(f"bit_count({a}.parity[{i}] ^ {b}.parity[{i}])" for i in range(PARITY_WORDS))
    na, nb = f"{a}.n_shingles", f"{b}.n_shingles"
    return F.expr(f"least({na}, {nb}) * 100 >= greatest({na}, {nb}) * {percent} AND ({apart}) * {100 + percent} <= ({na} + {nb}) * {100 - percent}")


def _close_in_detail(pairs: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) without those of large sets that the finer parity bits rule out.

    Rows of different length are compared at the shorter length: bits of
    classes that fall together there are added modulo two.
    """
    fine = marks.where("fine IS NOT NULL").select("doc_id", "n_shingles", "fine")
    words = "least(size(x.fine), size(y.fine))"

    def folded(side: str) -> str:
        return f"aggregate(sequence(i, size({side}.fine) - 1, {words}), 0L, (s, k) -> s ^ {side}.fine[k])"

    apart = f"aggregate(sequence(0, {words} - 1), 0L, (n, i) -> n + bit_count({folded('x')} ^ {folded('y')}))"
    close = F.expr(f"{apart} * {100 + percent} <= (x.n_shingles + y.n_shingles) * {100 - percent}")
    both = pairs.join(fine.alias("x"), F.col("a") == F.col("x.doc_id"), "left").join(fine.alias("y"), F.col("b") == F.col("y.doc_id"), "left")
    return both.where(F.when(F.col("x.fine").isNull() | F.col("y.fine").isNull(), True).otherwise(close)).select("a", "b")


def _linked(pairs: DataFrame, docs: DataFrame, size: int, percent: int, path: str) -> DataFrame:
    """The pairs (a, b) that reach the similarity, by overlaps counted per fragment and summed.

    The cut sets of all documents in ``pairs`` are stored at ``path``.
    """
    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b, "text")):
            grams, offsets = shingle_sets(part.column("text"), size)
            owner = np.repeat(np.arange(part.num_rows), np.diff(offsets))
            # Sets are sorted by n-gram, so the top bits cut each into consecutive segments.
            cell = owner * FRAGMENTS + (grams >> np.uint64(60)).astype(np.int64)
            segments = offsets_of(np.bincount(cell, minlength=part.num_rows * FRAGMENTS)).astype(np.int32)
            ids = np.repeat(part.column("doc_id").to_numpy(zero_copy_only=False), FRAGMENTS)
            yield pa.record_batch(
                [pa.array(ids), pa.array(np.tile(np.arange(FRAGMENTS, dtype=np.int32), part.num_rows)),
                 pa.ListArray.from_arrays(pa.array(segments), pa.array(grams.view(np.int64)))],
                ["doc_id", "fragment", "grams"],
            )

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    cut = docs.join(wanted, "doc_id", "left_semi").mapInArrow(fragments, "doc_id long, fragment int, grams array<long>")
    cut.write.parquet(path)
    cut = docs.sparkSession.read.parquet(path)
    left = cut.select(F.col("doc_id").alias("a"), "fragment", F.col("grams").alias("left"))
    right = cut.select(F.col("doc_id").alias("b"), "fragment", F.col("grams").alias("right"))
    overlaps = pairs.join(left, "a").join(right, ["b", "fragment"]).select("a", "b", F.size(F.array_intersect("left", "right")).alias("shared"), (F.size("left") + F.size("right")).alias("both"))
    summed = overlaps.groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.sum("both").alias("both"))
    return summed.where(F.col("shared") * 100 >= (F.col("both") - F.col("shared")) * percent).select("a", "b")


def similarity_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Set size and component of every document linked by n-gram similarity.

    Two documents link when ``100 * shared >= percent * union`` over their sets
    of hashed word n-grams (64 bits).  ``component_id`` is the smallest id that
    a document reaches through links, its own included.  Documents with null or
    empty text, or only white space, have no n-grams and link with nothing.
    Rows that share an id are each returned and count as one node.  Null ids
    keep a null component.  Other columns are ignored; an empty table gives no
    rows.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "similarity")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    sets = stored(_describe(docs, _frequency_classes(docs, size), size, percent), "sets")
    known = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # One document stands for all with an equal set.
    heads = stored(known.groupBy("digest").agg(F.min("doc_id").alias("head")), "heads")
    distinct = known.join(heads.select(F.col("head").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi").dropDuplicates(["doc_id"])

    # N-grams found in the prefixes of the same documents are one bucket, named by its members' hashes.
    gram = Window.partitionBy("gram")
    postings = distinct.select("doc_id", F.explode("prefix").alias("gram")).select(
        "doc_id", F.count("*").over(gram).alias("n"),
        F.bit_xor(F.xxhash64("doc_id")).over(gram).alias("k1"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).over(gram).alias("k2"),
        F.min("doc_id").over(gram).alias("low"), F.max("doc_id").over(gram).alias("high"),
    )
    members = stored(postings.where("n > 1").distinct(), "members")
    marks = stored(distinct.select("doc_id", "n_shingles", "parity", "fine"), "marks")

    def described(pairs: DataFrame) -> DataFrame:
        slim = marks.drop("fine")
        a, b = slim.alias("x"), slim.alias("y")
        pairs = pairs.join(a, F.col("a") == F.col("x.doc_id")).join(b, F.col("b") == F.col("y.doc_id"))
        return pairs.where(_may_link("x", "y", percent)).select("a", "b")

    near = members.select(F.explode(F.array("low", "high")).alias("a"), F.col("doc_id").alias("b")).where("a != b")
    near = near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    near = stored(_close_in_detail(described(near), marks, percent), "near")
    first = stored(_linked(near, docs, size, percent, f"{folder}/near-sets"), "first")
    component = connected_components(first, f"{folder}/first-components", rounds=1)

    # What is left: pairs of one bucket in different components.
    labelled = members.select("doc_id", "n", "k1", "k2").join(component.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "doc_id")).join(marks.drop("fine"), "doc_id")
    bucket = Window.partitionBy("n", "k1", "k2")
    labelled = labelled.withColumn("mixed", F.min("component").over(bucket) != F.max("component").over(bucket)).where("mixed")
    labelled = stored(labelled, "labelled")
    x, y = labelled.alias("x"), labelled.alias("y")
    same = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("n", "k1", "k2")]
    across = (F.col("x.doc_id") < F.col("y.doc_id")) & (F.col("x.component") != F.col("y.component"))
    rest = x.join(y, [*same, across & _may_link("x", "y", percent)]).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()
    rest = stored(_close_in_detail(rest.join(near, ["a", "b"], "left_anti"), marks, percent), "rest")
    links = first.unionByName(_linked(rest, docs, size, percent, f"{folder}/rest-sets"))
    component = connected_components(stored(links, "links"), f"{folder}/components")

    # Copies follow the document that stands for them.
    heads = heads.join(component.withColumnRenamed("node", "head"), "head", "left")
    heads = heads.select("digest", F.coalesce("component", "head").alias("component_id"))
    found = known.select("doc_id", "n_shingles", "digest").join(heads, "digest")
    alone = sets.where("n_shingles = 0 OR doc_id IS NULL").select("doc_id", "n_shingles", "digest", F.col("doc_id").alias("component_id"))
    return found.select("doc_id", "n_shingles", "component_id").unionByName(alone.drop("digest"))


def document_similarity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by 0.8 similarity of their 5-word shingles."""
    return similarity_groups(read_table(spark, root, "documents"))
