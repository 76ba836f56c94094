"""Conversations formatted as training windows with a loss mask.

A turn is written ``<turn>role`` line feed ``text</turn>``. Inside roles and texts a backslash
becomes two, ``<turn>`` and ``</turn>`` get a backslash behind their ``<``, and a line feed in a
role gets one before it; dropping the first backslash of every pair restores the input.

Prefix sums of the turns' words cut a conversation into windows at turn boundaries. A window's
new turns hold at most ``budget`` words, unless a single turn is longer. Each window starts with
the conversation's leading system turn and with the last turns of the window before it, up to
``history`` words. The loss mask covers the new assistant turns only, so that every one is learnt
once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodia.llm.storage import word_count

OPEN, CLOSE = "<turn>", "</turn>"


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, "<(/?turn>)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """Windows of all conversations in ``turns`` (conv_id, turn, role, text).

    Returns one row per window: conv_id, window (from 0), text, first_new (index of the first
    turn that no earlier window holds as new; turns before it are repeated) and loss, an array
    of (start, end) code-point offsets into text. Null roles and texts count as empty; turns
    with equal numbers are ordered by role and text; rows with a null conv_id form one
    conversation; further columns are ignored.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    in_window = Window.partitionBy("conv_id", "own")
    step = budget // 2
    placed = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("words", word_count(F.col("text")))
        .withColumn("pos", F.row_number().over(order))
        .withColumn("upto", F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("from", F.col("upto") - F.col("words"))
        # Turns starting within one stretch of `step` words share a window; one longer than that is alone.
        .withColumn("stretch", F.struct(F.floor(F.col("from") / step), F.when(F.col("words") > step, F.col("pos"))))
        .withColumn("opens", (~F.col("stretch").eqNullSafe(F.lag("stretch").over(order))).cast("long"))
        .withColumn("own", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)) - 1)
        .withColumn("last", F.max("own").over(Window.partitionBy("conv_id")))
        .withColumn("ends", F.max("upto").over(in_window))
    )
    leading = (F.col("pos") == 1) & (F.col("role") == "system")
    again = (F.col("own") < F.col("last")) & (F.col("ends") - F.col("from") <= history)
    windows = (F.when(leading, F.sequence("own", "last"))
               .when(again, F.array(F.col("own"), F.col("own") + 1)).otherwise(F.array("own")))
    head = F.concat(F.lit(OPEN), F.regexp_replace(escape(F.col("role")), "\n", "\\\\\n"), F.lit("\n"))
    before = Window.partitionBy("conv_id", "window").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    body = escape(F.col("text"))
    written = (
        placed.withColumn("head", head).withColumn("body", body)
        .withColumn("window", F.explode(windows))
        .withColumn("new", F.col("window") == F.col("own"))
        .withColumn("piece", F.concat("head", "body", F.lit(CLOSE)))
        .withColumn("start", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.length("head"))
        .withColumn("loss", F.when(F.col("new") & (F.col("role") == "assistant"), F.struct(
            F.col("start"), (F.col("start") + F.length("body")).alias("end"))))
    )
    pieces = F.array_sort(F.collect_list(F.struct("pos", "piece")))
    return written.groupBy("conv_id", "window").agg(
        F.array_join(F.transform(pieces, lambda p: p["piece"]), "").alias("text"),
        F.sum((~F.col("new")).cast("int")).cast("int").alias("first_new"),
        F.array_sort(F.collect_list("loss")).alias("loss"))


def read_turns(windows: DataFrame) -> DataFrame:
    """Per window, its new turns (role, text) and the text under its loss mask, all unescaped."""
    parts = F.split(F.substr("text", F.lit(1), F.length("text") - len(CLOSE)), CLOSE, -1)
    new = F.slice(parts, F.col("first_new") + 1, F.size(parts))
    # The role ends at the first line feed behind an even number of backslashes. Spark's regular
    # expressions recurse on repeated alternatives, so the pattern has none.
    shape = r"(?s)^<turn>(.*?(?<!\\)(?:\\\\)*+)\n(.*)$"
    turns = F.transform(new, lambda p: F.struct(
        unescape(F.regexp_extract(p, shape, 1)).alias("role"), unescape(F.regexp_extract(p, shape, 2)).alias("text")))
    loss = F.transform("loss", lambda s: unescape(F.substr("text", s["start"] + 1, s["end"] - s["start"])))
    return windows.select("conv_id", "window", turns.alias("turns"), F.array_join(loss, "").alias("loss_text"),
                          F.length("text").alias("chars"))
