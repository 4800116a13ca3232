"""Documents that repeat passages of a benchmark, found by winnowing.

Every stretch of ten words has six n-grams of five words; the smallest of their
hashes is the stretch's fingerprint.  Equal stretches have equal fingerprints,
so joining the fingerprints of both tables misses none, and as neighbouring
stretches mostly share theirs, a document sends few of them.  Each hit is then
extended: the stretches that it stands for are compared word by word.

Everything runs as Spark expressions.  The texts are read twice and shuffled
only if there are too many hits to send them to the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.sources.tables import new_work_dir, read_table

WINDOW = 10
GRAM = 5
# Up to this many hits (some tens of megabytes) are sent to the texts; beyond it both are shuffled.
BROADCAST_HITS = 1_000_000

# A-Z become a-z; ASCII characters other than letters and digits separate words.
UPPER = "".join(map(chr, range(0x41, 0x5B)))
BETWEEN = "".join(map(chr, [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: str | Column) -> Column:
    """The words of a text, A-Z lower-cased; none for null."""
    spaced = F.btrim(F.translate(F.coalesce(text, F.lit("")), UPPER + BETWEEN, UPPER.lower() + " " * len(BETWEEN)))
    return F.when(spaced == "", F.array().cast("array<string>")).otherwise(F.split(spaced, " +"))


def _upto(n: Column) -> Column:
    """0, 1, ... n - 1."""
    return F.when(n < 1, F.array().cast("array<int>")).otherwise(F.sequence(F.lit(0), n - 1))


def _least_grams(rows: DataFrame, length: int, gram: int) -> DataFrame:
    """Adds ``_least``: for each stretch of ``length`` words in ``words`` the least hash of its n-grams."""
    gram = min(gram, length)
    places = _upto(F.size("words") - gram + 1)
    rows = rows.withColumn("_grams", F.transform(places, lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(gram)])))
    if gram == length:
        return rows.withColumn("_least", F.col("_grams"))
    starts = _upto(F.size("words") - length + 1)
    return rows.withColumn("_least", F.transform(starts, lambda i: F.least(*[F.get("_grams", i + k) for k in range(length - gram + 1)])))


def _hits(docs: DataFrame, prints: DataFrame, length: int, gram: int) -> DataFrame:
    """Starts of stretches of ``length`` words whose fingerprint is among ``prints``.

    A fingerprint is sent where it changes, and again after as many stretches as
    can share one n-gram, so each stands for a bounded run of starts.
    """
    run = length - min(gram, length) + 1
    sent = F.filter(
        F.transform("_least", lambda x, i: F.when((i % run == 0) | (x != F.get("_least", i - 1)), F.struct(i.alias("start"), x.alias("print")))),
        lambda x: x.isNotNull(),
    )
    rows = _least_grams(docs, length, gram).select("doc_id", "digest", F.inline(sent))
    found = rows.join(prints.where(F.col("length") == length).select("print").distinct(), "print", "left_semi")
    return found.select("doc_id", "digest", F.lit(length).alias("length"), "start", F.lit(run).alias("run"))


def contamination(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Words of every document that lie in a passage of a benchmark item.

    A passage is ``window`` consecutive words of an item, or the whole item if it
    is shorter.  Per row of ``docs``: its id, ``n_words``, ``n_hit`` (words inside
    any occurrence of a passage) and ``items`` (ids of the items whose passages
    occur, as sorted strings).

    Null and empty texts have no words, and items without words match nothing.
    Repeated rows each get the same result; rows that share an id but not the
    text are told apart.  An item without an id marks words but is not listed.
    Other columns are ignored; an empty table of documents gives no rows.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "winnowing")
    long_enough = F.least(F.size("words"), F.lit(window))
    cut = items.select(F.col(item_column).cast("string").alias("item"), words_of(text_column).alias("words")).withColumn("length", long_enough)
    lengths = sorted(r[0] for r in cut.where("length > 0").select("length").distinct().collect())  # at most ``window`` of them
    # The digest of the text tells rows apart that share an id.
    keyed = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("digest"), F.col(text_column).alias("text"))
    counted = keyed.select("doc_id", "digest", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    if not lengths:
        return counted.select(F.col("doc_id").alias(id_column), "n_words", F.lit(0).cast("long").alias("n_hit"), none.alias("items"))

    for length in lengths:
        stretches = F.transform("_least", lambda x, i: F.struct(x.alias("print"), _stretch(i, length).alias("stretch")))
        _least_grams(cut.where(F.col("length") == length), length, gram).select("item", "length", F.inline(stretches)).distinct() \
            .write.mode("append").parquet(f"{folder}/passages")
    passages = spark.read.parquet(f"{folder}/passages")
    for length in lengths:
        _hits(keyed.select("doc_id", "digest", words_of("text").alias("words")), passages, length, gram).write.mode("append").parquet(f"{folder}/hits")
    hits = spark.read.parquet(f"{folder}/hits")

    # Each hit is extended to all stretches that it stands for; they are compared as text.
    starts = hits.groupBy("doc_id", "digest").agg(F.collect_set(F.struct("length", "start", "run")).alias("hits"))
    if hits.count() <= BROADCAST_HITS:
        starts = F.broadcast(starts)
    starts = starts.alias("h")
    same = F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.col("d.digest") == F.col("h.digest"))
    near = keyed.alias("d").join(starts, same).select("d.doc_id", "d.digest", words_of("d.text").alias("words"), "h.hits")
    near = near.select("doc_id", "digest", F.inline(F.array_distinct(F.concat(*[_extended(n) for n in lengths]))))
    equal = near.join(passages.select("length", "stretch", "item"), ["length", "stretch"])
    # Stretches first lose their items and items their stretches, each in its own grouping.
    equal = equal.select("doc_id", "digest", F.inline(F.array(
        F.struct(F.struct("start", "length").alias("place"), F.lit(None).cast("string").alias("item")),
        F.struct(F.lit(None).cast("struct<start:int,length:int>").alias("place"), F.col("item")),
    ))).distinct()
    marked = equal.groupBy("doc_id", "digest").agg(F.collect_set("place").alias("places"), F.collect_set("item").alias("items"))
    inside = F.flatten(F.transform("places", lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1)))
    marked = marked.select("doc_id", "digest", F.size(F.array_distinct(inside)).cast("long").alias("n_hit"), F.sort_array("items").alias("items"))
    marked, counted = marked.alias("m"), counted.alias("c")
    same = F.col("c.doc_id").eqNullSafe(F.col("m.doc_id")) & (F.col("c.digest") == F.col("m.digest"))
    return counted.join(marked, same, "left").select(
        F.col("c.doc_id").alias(id_column), "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", none).alias("items"))


def _stretch(start: Column, length: int) -> Column:
    """``length`` words from ``start`` on with a space between them; null beyond the end."""
    words = [F.get("words", start + k) for k in range(length)]
    return F.when(start + length <= F.size("words"), F.concat_ws(" ", *words))


def _extended(length: int) -> Column:
    """All stretches of ``length`` words that the row's ``hits`` stand for, with their starts."""
    def stretches(hit: Column) -> Column:
        starts = F.sequence(hit["start"], hit["start"] + hit["run"] - 1)
        return F.transform(starts, lambda i: F.struct(F.lit(length).alias("length"), i.alias("start"), _stretch(i, length).alias("stretch")))

    return F.flatten(F.transform(F.filter("hits", lambda hit: hit["length"] == length), stretches))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in the benchmark, with a digest of the items."""
    found = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
