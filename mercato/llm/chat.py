"""Formatting of conversations as training texts of limited length.

A conversation that is longer than the token budget becomes several windows.  Running
sums of the turns' tokens place each turn on a grid as wide as the room for new turns,
so windows always break between turns.  Every window starts with the conversation's
system turn and repeats the end of the window before; what is repeated is not learnt
again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "<|turn|>", "<|text|>", "<|end|>\n"  # a turn is OPEN role MIDDLE text CLOSE
# Control strings of this and other common templates; a backslash after the first character makes them plain text.
CONTROL = r"\||/?s>|/?INST\]|</?SYS>>"


def escaped(text: Column) -> Column:
    """A text without control strings; ``unescaped`` turns it back."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={CONTROL})", r"$1\\$2")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={CONTROL})", "$1$2")


def token_estimate(text: Column) -> Column:
    """About how many tokens a text has: pieces of up to five letters, three digits or one other character."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,5}|\p{N}{1,3}|[^\s\p{L}\p{N}]"))


def formatted(turns: DataFrame, budget: int = 2048, history: int = 256,
              tokens: Callable[[Column], Column] = token_estimate) -> DataFrame:
    """Conversations as windows of about ``budget`` tokens, with the parts to learn.

    ``turns`` has conv_id, turn, role and text.  Turns are taken by turn number, then role and
    text; null numbers come first, null roles and texts count as empty, repeated rows stay,
    and rows without conv_id are one conversation.

    Returns conv_id, window (from 0), text, n_repeated (how many turns at its start
    were in an earlier window) and targets, the (start, stop) code points of the
    assistant texts to learn; each is a target in one window.  The turns repeated from
    the window before have up to ``history`` tokens.  A turn that has more tokens than
    there is room for is a window of its own, above the budget.

    All turns of a conversation are sorted in one task, which can spill, but only one
    window at a time is held in memory.
    """
    text = F.concat(F.lit(OPEN), escaped("role"), F.lit(MIDDLE))
    turns = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("tokens", tokens(F.col("text")).cast("long") + 4)
        .select("*", text.alias("head"), escaped(F.col("text")).alias("body"))
    )
    whole = Window.partitionBy("conv_id")
    ordered = whole.orderBy("turn", "role", "text")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = turns.select("*", F.row_number().over(ordered).alias("place"), F.sum("tokens").over(so_far).alias("stop"))
    turns = turns.withColumn("is_system", (F.col("place") == 1) & (F.col("role") == "system"))
    always = F.max(F.when(F.col("is_system"), F.col("tokens")).otherwise(0)).over(whole)
    turns = turns.withColumn("room", F.greatest(F.lit(budget - history) - always, F.lit(1)))

    # A turn that lies in one cell of the grid shares its window with the cell; one across an edge stands alone.
    cell = F.struct(F.floor((F.col("stop") - F.col("tokens")) / F.col("room")), F.floor((F.col("stop") - 1) / F.col("room")))
    turns = turns.withColumn("cell", cell)
    breaks = (F.lag("cell").over(ordered) != F.col("cell")).cast("int")
    turns = turns.withColumn("window", F.coalesce(F.sum(breaks).over(so_far), F.lit(0)))
    turns = turns.select("*", F.max("window").over(whole).alias("last"),
                         F.max("stop").over(Window.partitionBy("conv_id", "window")).alias("window_stop"))
    is_history = (F.col("window") < F.col("last")) & (F.col("window_stop") - F.col("stop") + F.col("tokens") <= history)
    until = F.when(F.col("is_system"), F.col("last")).when(is_history, F.col("window") + 1).otherwise(F.col("window"))

    copies = turns.select("conv_id", "place", "role", "head", "body", F.col("window").alias("own"),
                          F.explode(F.sequence("window", until)).alias("window"))
    new = F.col("window") == F.col("own")
    piece = F.concat("head", "body", F.lit(CLOSE))
    before = Window.partitionBy("conv_id", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length(piece)).over(before), F.lit(0)) + F.length("head")
    target = F.when(new & (F.col("role") == "assistant"), F.struct(
        start.alias("start"), (start + F.length("body")).alias("stop")))
    pieces = copies.select("conv_id", "window", "place", new.alias("new"), piece.alias("piece"), target.alias("target"))
    windows = pieces.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("place", "piece"))).alias("pieces"),
        F.array_sort(F.collect_list("target")).alias("targets"), F.count_if(~F.col("new")).cast("int").alias("n_repeated"))
    return windows.select("conv_id", "window", F.array_join("pieces.piece", "").alias("text"), "n_repeated", "targets")


def read_back(windows: DataFrame) -> DataFrame:
    """The conversations in formatted windows.

    Returns conv_id, turns (role and text), learnt (the assistant texts to learn) and
    n_chars, the length of all windows.
    """
    pieces = F.split("text", r"<\|end\|>\n")  # the last one is empty
    new = F.slice(pieces, F.col("n_repeated") + 1, F.size(pieces) - 1 - F.col("n_repeated"))
    parts = F.transform(new, lambda p: F.split(p, r"<\|turn\|>|<\|text\|>"))
    turns = F.transform(parts, lambda p: F.struct(unescaped(p[1]).alias("role"), unescaped(p[2]).alias("text")))
    learnt = F.transform("targets", lambda t: unescaped(F.substring(F.col("text"), t["start"] + 1, t["stop"] - t["start"])))
    part = F.struct("window", turns.alias("turns"), learnt.alias("learnt"), F.length("text").alias("n_chars"))
    together = windows.groupBy("conv_id").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    return together.select(
        "conv_id", F.flatten("parts.turns").alias("turns"), F.flatten("parts.learnt").alias("learnt"),
        F.aggregate("parts.n_chars", F.lit(0).cast("long"), lambda total, n: total + n).alias("n_chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the formatted windows of each conversation hold, read back from them.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text and line break of each turn), loss_chars and
    loss_sha256 (of all texts to learn, joined), and formatted_chars, the length of all windows.
    """
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = F.array_join("learnt", "")
    return read_back(formatted(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
        F.col("n_chars").alias("formatted_chars"))
