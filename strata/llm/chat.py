"""Rebuild conversations from event logs and render them as training examples.

A log has one row per event: ``(conv_id, seq, message, kind, role, text)``. A
``delta`` adds to its message; an ``edit`` or ``regenerate`` discards what the
message said so far and starts again with its own text. Events apply in order of
``seq``, ties in order of their other columns. Null texts add nothing, and a
message of such events alone is empty. A message takes the first role that its
events name, or an empty one.

The template wraps each message as ``<|im_start|>role``, a line break, the text and
``<|im_end|>``. A ``<|`` inside a text gets a backslash between its two characters
(one more where some are there already), so no text can end its own turn, and
``unescape`` brings back the original. Line breaks in a role become spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """``(conv_id, message, role, text)``: every message as its last edit or regeneration left it."""
    restarts = F.col("kind").isin("edit", "regenerate")
    folded = events.groupBy("conv_id", "message").agg(
        F.sort_array(F.collect_list(F.struct("seq", "kind", "role", "text"))).alias("parts"),
        F.max(F.when(restarts, F.struct("seq", "kind", "role", "text"))).alias("restart"))
    last = F.filter("parts", lambda p: F.col("restart").isNull() | (p >= F.col("restart")))
    role = F.get(F.filter(F.transform("parts", lambda p: p.role), lambda r: r.isNotNull()), F.lit(0))
    return folded.select("conv_id", "message", F.coalesce(role, F.lit("")).alias("role"),
                         F.array_join(F.transform(last, lambda p: p.text), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """``(conv_id, text, loss)``: one example per conversation, with the spans of assistant text.

    A span is the first character and the character after the last, counted in code points.
    """
    head = F.concat(F.lit(START), escape(F.regexp_replace("role", r"[\r\n]", " ")), F.lit("\n"))
    turns = messages.withColumn("head", head).withColumn("body", escape(F.col("text")))
    turns = turns.withColumn("piece", F.concat("head", "body", F.lit(END)))
    order = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.coalesce(F.sum(F.length("piece")).over(order), F.lit(0)) + F.length("head")
    span = F.when(F.col("role") == "assistant", F.struct(begin.alias("start"), (begin + F.length("body")).alias("stop")))
    gathered = turns.withColumn("span", span).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("message", "piece", "span"))).alias("turns"))
    return gathered.select("conv_id", F.array_join("turns.piece", "").alias("text"),
                           F.filter("turns.span", lambda s: s.isNotNull()).alias("loss"))


def parse(examples: DataFrame) -> DataFrame:
    """Add what the rendered text says: ``turns`` of role and text, and ``learned``, the texts under the loss mask."""
    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        body = F.substring(piece, F.length(role) + 2, F.length(piece) - F.length(role) - 1 - len(END))
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    pieces = F.filter(F.split("text", r"<\|im_start\|>"), lambda p: p != "")
    learned = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), (s.start + 1).cast("int"), (s.stop - s.start).cast("int"))))
    return examples.withColumn("turns", F.transform(pieces, turn)).withColumn("learned", learned)


def example_digests(examples: DataFrame) -> DataFrame:
    """Turns, masked text and length of every rendered example, as digests for checking a stored corpus."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    masked = F.array_join("learned", "")
    return parse(examples).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length(masked).cast("bigint").alias("loss_chars"), F.sha2(masked.cast("binary"), 256).alias("loss_sha256"),
        F.length("text").cast("bigint").alias("formatted_chars"))
