"""Secret scan: fixed rules and a learned model of what credentials look like.

The model is a probabilistic automaton inferred from labelled credentials.  A
prefix tree over character classes is built from them, and states whose
outgoing frequencies agree within a Hoeffding bound are merged.  Every long run
of credential characters in a text is then scored by its likelihood.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.ragged import slices
from obsflow.sources.tables import read_table

# What the fixed rules look for, with the least length of the value.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
RULES = (("assign", ASSIGN, 2, 12), ("access", ACCESS, 0, 18), ("hex", HEX, 0, 16))
KINDS = ["assign", "access", "hex", "format"]

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
# Texts without any of this hold neither a rule's match nor a candidate.
WORTH_READING = r"(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{16}|[A-Za-z0-9+/_=-]{16}"
TRAINING_ROWS = 500


def classes(value: str) -> str:
    """A value with each character replaced by its class."""
    return "".join("d" if c.isdigit() else "h" if c in "abcdef" else "H" if c in "ABCDEF" else "l" if c.islower() else "U" if c.isupper() else "-" for c in value)


class FormatModel:
    """Probabilistic automaton of value formats; ``END`` stands for a value's end."""

    END = "$"

    def __init__(self, values: list[str], alpha: float = 0.05):
        self.next: list[dict[str, int]] = [{}]
        self.count: list[dict[str, int]] = [defaultdict(int)]
        for value in values:
            state = 0
            for c in classes(value):
                self.count[state][c] += 1
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.next.append({})
                    self.count.append(defaultdict(int))
                state = self.next[state][c]
            self.count[state][self.END] += 1
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_states()
        likely = sorted(self.likelihood(v) for v in values)
        # All but the least usual hundredth of the labelled values pass.
        self.least = likely[len(likely) // 100] if likely else math.inf

    def _alike(self, a: int, b: int) -> bool:
        """Whether two states and all that follows them differ by chance at most."""
        open_ = [(a, b)]
        while open_:
            a, b = open_.pop()
            na, nb = sum(self.count[a].values()), sum(self.count[b].values())
            if not na or not nb:
                continue
            slack = self.bound * (na**-0.5 + nb**-0.5)
            if any(abs(self.count[a].get(c, 0) / na - self.count[b].get(c, 0) / nb) > slack for c in {*self.count[a], *self.count[b]}):
                return False
            open_ += [(self.next[a][c], self.next[b][c]) for c in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to state ``a``."""
        open_ = [(a, b)]
        while open_:
            a, b = open_.pop()
            for c, n in self.count[b].items():
                self.count[a][c] += n
            for c, x in self.next[b].items():
                if c in self.next[a]:
                    open_.append((self.next[a][c], x))
                else:
                    self.next[a][c] = x

    def _merge_states(self) -> None:
        """Merge each new state with a settled one that it is alike, else settle it."""
        settled = [0]
        while True:
            edges = ((s, c, x) for s in settled for c, x in self.next[s].items() if x not in settled)
            edge = next(edges, None)
            if edge is None:
                return
            state, c, x = edge
            match = next((s for s in settled if self._alike(s, x)), None)
            if match is None:
                settled.append(x)
            else:
                self.next[state][c] = match
                self._fold(match, x)

    def likelihood(self, value: str) -> float:
        """Mean log-probability per character; minus infinity for an unknown format."""
        state, total = 0, 0.0
        for c in classes(value) + self.END:
            n = self.count[state].get(c, 0)
            if not n:
                return -math.inf
            total += math.log(n / sum(self.count[state].values()))
            state = self.next[state].get(c, state)
        return total / (len(value) + 1)

    def accepts(self, value: str) -> bool:
        """Whether a value mixes digits and letters and is as likely as labelled credentials."""
        mixed = any(c.isdigit() for c in value) and any(c.isalpha() for c in value)
        return mixed and self.likelihood(value) >= self.least


def find_secrets(text: str, model: FormatModel) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all secrets: every rule's matches, then further likely runs."""
    found = [(m.start(), k, m.end()) for k, (_, rule, group, least) in enumerate(RULES) for m in rule.finditer(text) if len(m[group]) >= least]
    found.sort()
    starts = [a for a, _, _ in found]
    reached = [0, *accumulate((b for _, _, b in found), max)]
    for m in CANDIDATE.finditer(text):
        # Free of the rules' matches: none that begins before its end reaches past its start.
        if reached[bisect_left(starts, m.end())] <= m.start() and model.accepts(m[0]):
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def labelled_credentials(docs: DataFrame, rows: int = TRAINING_ROWS) -> list[str]:
    """Values that texts themselves label as credentials, from at most ``rows`` texts."""
    text = F.regexp_extract("text", r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]{12,})""", 1)
    return [r[0] for r in docs.select(text.alias("value")).where("value != ''").limit(rows).collect()]


def scan(docs: DataFrame, model: FormatModel) -> DataFrame:
    """The rows with ``secrets``: kind, start and end (code points, end exclusive) of each.

    Null and empty texts have none.  Repeated rows are scanned alike, other
    columns pass through, and an empty table gives no rows.  The input's text
    column is ``text``; a column ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = "array<struct<kind:string,start:int,end:int>>"
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b, "text")):
            texts = part.column("text")
            worth = pc.fill_null(pc.match_substring_regex(texts, WORTH_READING), False).to_numpy(zero_copy_only=False)
            found = [[] for _ in range(len(texts))]
            for i in worth.nonzero()[0].tolist():
                found[i] = [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(texts[i].as_py(), shared.value)]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, arrow)], [*part.schema.names, "secrets"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(spans, f"{columns}, secrets {kind}")


def redact(scanned: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The rows with every secret in ``text`` replaced by ``mark``; overlapping ones become one."""
    def step(state: Column, s: Column) -> Column:
        new = s["start"] >= state["at"]
        gap = F.when(new, F.concat(F.col("text").substr(state["at"] + 1, s["start"] - state["at"]), F.lit(mark))).otherwise("")
        return F.struct(F.concat(state["text"], gap).alias("text"), F.greatest(state["at"], s["end"]).alias("at"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    clean = F.aggregate("secrets", start, step, lambda s: F.concat(s["text"], F.col("text").substr(s["at"] + 1, F.length("text"))))
    return scanned.withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(F.col("text")))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by rule, a digest of the rules' spans, and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = scan(docs, FormatModel(labelled_credentials(docs)))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "format")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
