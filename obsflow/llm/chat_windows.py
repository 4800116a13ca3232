"""Conversations formatted as training windows of a bounded number of tokens.

Prefix sums over the turns' token counts give every turn its window, so windows
begin and end with whole turns.  Each window repeats the system turn and a
limited stretch of the turns before it; repeated turns lie outside the loss
mask, so every assistant text is a target exactly once.  Everything runs as
Spark expressions, and no step gathers more than one window in a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 2048
HISTORY = 256

BEGIN, END = "<|im_start|>", "<|im_end|>\n"
# Control strings of this and other chat templates.  A backslash behind the first
# character makes them plain text; one more is added where some stand already.
CONTROL = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|/?SYS>>)"


def escape(text: Column) -> Column:
    """The text with every control string in it made harmless."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Exactly what ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def format_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Windows of every conversation: ``conv_id``, ``window``, ``text``, ``fresh_from``, ``loss``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Tokens are
    estimated as a third of a turn's bytes.  A window holds its new turns,
    before them up to ``history`` tokens of earlier ones, and the system turn.
    Before an answer the turn that it answers is always repeated, however long.
    A window stays within ``budget`` unless such a turn takes more than half of
    it, or a new turn more than half of what the others leave.  ``fresh_from`` is where the new turns begin in
    ``text``, and ``loss`` lists start and length of each target, both in code
    points from 0.

    Null texts and roles count as empty, line breaks in a role become spaces.
    Turns with equal numbers go by role and text; repeated rows are repeated
    turns.  Rows with a null conversation form one conversation.  Other columns
    are ignored, and an empty table gives no rows.
    """
    turns = turns.select("conv_id", "turn", F.translate(F.coalesce("role", F.lit("")), "\n", " ").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.withColumn("tokens", F.ceil((F.octet_length("text") + F.octet_length("role")) / 3 + 4))
    conv = Window.partitionBy("conv_id")
    ordered = conv.orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answered = F.lead("role").over(conv.orderBy("turn", "role", "text")) == "assistant"
    system = F.when(F.col("role") == "system", F.struct("turn", "text", "tokens"))
    rows = turns.select("*", F.sum("tokens").over(ordered).alias("end"), F.row_number().over(conv.orderBy("turn", "role", "text")).alias("place"), answered.alias("answered"))
    question = F.max(F.when(F.col("answered") & (F.col("role") != "system"), F.col("tokens")))
    heads = rows.groupBy("conv_id").agg(F.min(system).alias("system"), F.max("tokens").alias("longest"), question.alias("question"))
    repeats = F.greatest(F.lit(history), F.least(F.col("question"), F.lit(budget // 2)))
    room = F.greatest(F.lit(budget) - repeats - F.coalesce("system.tokens", F.lit(0)), F.lit(1))
    heads = heads.select("conv_id", "system", F.greatest(room - F.col("longest"), F.ceil(room / 2)).alias("stride"))
    rows = rows.join(heads.select(F.col("conv_id").alias("c"), "stride"), F.col("conv_id").eqNullSafe(F.col("c"))).drop("c")
    rows = rows.withColumn("window", F.floor((F.col("end") - F.col("tokens")) / F.col("stride")))

    # Turns that the next window repeats: the last of each window, as far as the history reaches,
    # and the very last one if an answer follows.
    own = Window.partitionBy("conv_id", "window")
    rows = rows.withColumn("close", F.max("end").over(own)).withColumn("first", F.min("place").over(own))
    starts = rows.where("place = first").select("conv_id", "window", "place")
    following = starts.select("conv_id", F.lag("window").over(conv.orderBy("window")).alias("window"), F.col("window").alias("next")).where("window IS NOT NULL")
    asked = (F.col("close") == F.col("end")) & F.col("answered")
    tail = rows.where(((F.col("close") - F.col("end") + F.col("tokens") <= history) | asked) & (F.col("role") != "system"))
    tail, following = tail.alias("t"), following.alias("f")
    repeated = tail.join(following, F.col("t.conv_id").eqNullSafe(F.col("f.conv_id")) & (F.col("t.window") == F.col("f.window")))
    repeated = repeated.select("t.conv_id", F.col("f.next").alias("window"), "t.place", "t.role", "t.text", F.lit(False).alias("fresh"))
    fresh = rows.select("conv_id", "window", "place", "role", "text", F.lit(True).alias("fresh"))
    again = starts.where("window > 0").alias("s").join(heads.where("system IS NOT NULL").alias("h"), F.col("s.conv_id").eqNullSafe(F.col("h.conv_id")))
    again = again.select("s.conv_id", "s.window", F.lit(0).alias("place"), F.lit("system").alias("role"), F.col("h.system.text").alias("text"), F.lit(False).alias("fresh"))

    parts = fresh.unionByName(repeated).unionByName(again)
    head = F.concat(F.lit(BEGIN), escape("role"), F.lit("\n"))
    parts = parts.select("conv_id", "window", "place", "fresh", head.alias("head"), escape("text").alias("body"), (F.col("fresh") & (F.col("role") == "assistant")).alias("target"))
    # Offsets are running sums over the window's pieces.
    before = Window.partitionBy("conv_id", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(END)
    parts = parts.withColumn("at", F.coalesce(F.sum(size).over(before), F.lit(0)))
    pieces = F.sort_array(F.collect_list(F.struct("place", F.concat("head", "body", F.lit(END)).alias("piece"))))
    span = F.when(F.col("target"), F.struct((F.col("at") + F.length("head")).alias("start"), F.length("body").cast("long").alias("length")))
    return parts.groupBy("conv_id", "window").agg(
        F.array_join(F.transform(pieces, lambda x: x["piece"]), "").alias("text"),
        F.min(F.when(F.col("fresh"), F.col("at"))).alias("fresh_from"),
        F.sort_array(F.collect_list(span)).alias("loss"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """Per conversation, what its windows say: turns, targets and sizes.

    ``turns`` is role, line break, text, line break for every turn, ``targets``
    the text under the loss mask; both are one string per conversation.
    """
    fresh = F.expr("substring(text, int(fresh_from) + 1)")
    turns = F.filter(F.split(fresh, r"<\|im_end\|>\n"), lambda x: x != "")
    turns = F.transform(turns, lambda x: F.concat(unescape(F.substring(x, len(BEGIN) + 1, 2**31 - 1)), F.lit("\n")))
    targets = F.transform("loss", lambda x: unescape(F.col("text").substr((x["start"] + 1).cast("int"), x["length"].cast("int"))))
    read = windows.select("conv_id", "window", F.size(turns).alias("n"), F.array_join(turns, "").alias("turns"), F.array_join(targets, "").alias("targets"), F.length("text").alias("chars"))

    def joined(name: str) -> Column:
        return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("window", name))), lambda x: x[name]), "").alias(name)

    return read.groupBy("conv_id").agg(F.sum("n").cast("long").alias("n_turns"), joined("turns"), joined("targets"), F.sum("chars").cast("long").alias("formatted_chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of every conversation as read back from its formatted windows."""
    found = read_back(format_windows(turns))
    return found.select(
        "conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"),
        F.length("targets").cast("long").alias("loss_chars"), F.sha2("targets", 256).alias("loss_sha256"), "formatted_chars",
    )
