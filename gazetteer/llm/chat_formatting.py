"""Turn conversations into training examples, one for each assistant reply.

Every example holds all turns up to and including one assistant reply, and
only that reply is trainable. Turns after the last reply, and conversations
without a reply, give one more example in which nothing is trainable, so no
turn is lost.

A turn is written ``<s>[INST]role[/INST]text</s>``. Where a role or a text
holds one of these control strings itself, a backslash goes behind its first
character; ``unescaped`` takes it out again, so formatting is reversible.

Order and gaps: turns are sorted by ``turn`` (NULL first), ties by role, then
text; repeated rows are repeated turns. A NULL role or text counts as empty.
An empty table gives no examples. Other columns of the input are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, BODY, CLOSE = "<s>[INST]", "[/INST]", "</s>"
REPLY_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """``text`` without any control string, reversibly."""
    return F.regexp_replace(text, r"([<\[])(\\*)(/?s>|/?INST\])", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)(/?s>|/?INST\])", r"$1$2$3")


def reply_examples(turns: DataFrame) -> DataFrame:
    """One row per example: conv_id, last_turn (its position, from 1), text, loss_start, loss_length.

    The trainable part is the ``loss_length`` characters from character
    ``loss_start`` (from 1) of ``text``.
    """
    row = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                   F.coalesce("text", F.lit("")).alias("text"))
    written = F.transform("rows", lambda t: F.struct(
        F.concat(F.lit(OPEN), escaped(t.role), F.lit(BODY), escaped(t.text), F.lit(CLOSE)).alias("text"),
        F.length(escaped(t.text)).alias("length"), (t.role == REPLY_ROLE).alias("reply")))
    ends = F.filter(F.sequence(F.lit(1), F.size("written")),
                    lambda i: F.element_at("written", i).reply | (i == F.size("written")))
    last = F.element_at("written", F.col("last_turn"))
    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))
            .select("conv_id", written.alias("written"))
            .select("conv_id", "written", F.explode(ends).alias("last_turn"))
            .select("conv_id", "last_turn",
                    F.array_join(F.transform(F.slice("written", F.lit(1), F.col("last_turn")), lambda t: t.text),
                                 "").alias("text"),
                    F.when(last.reply, last.length).otherwise(0).alias("loss_length"))
            .select("conv_id", "last_turn", "text",
                    (F.length("text") - len(CLOSE) - F.col("loss_length") + 1).alias("loss_start"), "loss_length"))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read the examples back: one row per conversation with its turns and its trainable text, as digests.

    formatted_chars counts the characters of all its examples together.
    """
    loss = unescaped(F.expr("substring(text, loss_start, loss_length)"))
    parts = F.filter(F.split("text", CLOSE), lambda t: t != "")
    turn = lambda t: F.concat(
        unescaped(F.substring_index(F.substring(t, len(OPEN) + 1, 2**31 - 1), BODY, 1)), F.lit("\n"),
        unescaped(F.substring_index(t, BODY, -1)), F.lit("\n"))
    return (examples.withColumn("loss", loss)
            .groupBy("conv_id").agg(
                F.max_by("text", "last_turn").alias("text"),
                F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("last_turn", "loss"))),
                                         lambda x: x.loss), "").alias("loss"),
                F.sum(F.length("text")).alias("formatted_chars"))
            .select("conv_id", F.size(parts).cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform(parts, turn), ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    "formatted_chars"))
