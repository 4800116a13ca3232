"""Quality rules as a short-circuit cascade of column expressions.

Each rule rejects documents.  Its cost and the share it rejects are measured on
a sample, and rules run in the order of rejection per cost, so most bad
documents leave before the dear rules are evaluated.  The order never changes
which documents are kept.  Everything runs as Spark expressions.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
SAMPLE_ROWS = 2000

MEASURES = ["n_words", "word_chars", "n_symbols", "line_chars", "dup_line_chars", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]

# Rules beyond the base measures; true rejects.  The measures are columns, the text is ``text``.
# Repeated lines count by their length, as one short line said twice does no harm.
RULES = {
    "symbols": "10 * n_symbols > n_words",
    "repeated lines": "10 * dup_line_chars > 3 * line_chars",
    "word length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "capitals": r"2 * length(regexp_replace(text, '\\P{Lu}+', '')) > word_chars",
    "few letters": r"2 * length(regexp_replace(text, '\\P{L}+', '')) < word_chars",
}


def measured(docs: DataFrame) -> DataFrame:
    """The rows with the base measures of their ``text`` as further columns.

    Repeated 3-word windows are found by sorting their hashes, each with its
    position in as many low bits as the text needs; equal neighbours are then
    compared by the full 64 bits.  A generator emits the measures, so that later filters on them use
    the values instead of computing them again.
    """
    text = F.coalesce("text", F.lit(""))
    space = F.lit(" \t\n\x0b\x0c\r")
    inner = F.btrim(text, space)
    steps = docs.select("*", F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SPACE)).alias("_words"))
    steps = steps.withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: F.btrim(line, space) != ""))
    at = F.when(F.size("_words") < 3, F.array().cast("array<int>")).otherwise(F.sequence(F.lit(0), F.size("_words") - 3))
    # All bits that a position may have: 2^k - 1 for a k-bit number of words.
    steps = steps.withColumn("_places", F.expr("shiftleft(1L, length(bin(size(_words)))) - 1"))
    steps = steps.withColumn("_grams", F.transform(at, lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))))
    steps = steps.withColumn("_sorted", F.sort_array(F.transform("_grams", lambda x, i: x.bitwiseAND(F.bitwise_not("_places")).bitwiseOR(i.cast("long")))))

    def place(x: Column) -> Column:
        return x.bitwiseAND(F.col("_places")).cast("int")

    def same(x: Column, y: Column) -> Column:
        close = x.bitwiseXOR(y).between(F.lit(0), F.col("_places"))
        return F.coalesce(close & (F.get("_grams", place(x)) == F.get("_grams", place(y))), F.lit(False))

    found = F.filter("_sorted", lambda x, i: same(x, F.get("_sorted", i - 1)) | same(x, F.get("_sorted", i + 1)))
    covered = F.flatten(F.transform(found, lambda x: F.array(place(x), place(x) + 1, place(x) + 2)))
    measures = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.array_join("_lines", "")).cast("long").alias("line_chars"),
        (F.length(F.array_join("_lines", "")) - F.length(F.array_join(F.array_distinct("_lines"), ""))).cast("long").alias("dup_line_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct(covered)).cast("long").alias("n_repeat_words"),
    )
    rows = steps.select(*[c for c in docs.columns if c.lower() not in MEASURES], F.inline(F.array(measures)))
    return rows.withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))


def rule_order(rows: DataFrame, rules: dict[str, str], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejected rows per second, measured on at most ``sample_rows`` rows.

    One task reads the first partitions in turn and stops when it has enough.
    """
    sample = rows.coalesce(1).limit(sample_rows).cache()
    sample.count()

    def measure(rule: str) -> tuple[int, float]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(F.expr(rule))).first()[0]
        return rejected, time.perf_counter() - began

    idle = min(measure("text IS NULL")[1] for _ in range(2))
    found = {name: measure(rule) for name, rule in rules.items()}
    sample.unpersist()
    return sorted(rules, key=lambda name: -found[name][0] / max(found[name][1] - idle, 1e-4))


def judge(docs: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """The rows with their measures, ``base_failed`` and ``kept``.

    ``kept`` is false where the base measures fail or any rule rejects.  Empty
    and null texts fail; repeated rows are judged alike; an empty table gives no
    rows.  Measures take the place of input columns with their names.
    """
    rows = measured(docs.withColumn("text", F.coalesce("text", F.lit(""))))
    kept = F.when(F.col("base_failed"), False)
    for name in rule_order(rows.where("NOT base_failed"), rules):
        kept = kept.when(F.expr(rules[name]), False)
    return rows.withColumn("kept", kept.otherwise(True))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
