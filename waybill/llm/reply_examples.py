"""Chat training examples: one for every assistant turn.

An example is a conversation from its start up to one assistant turn.  Only that
reply is trainable, so every reply is trained on once, with all that came before it
as context.  If a conversation goes on after its last reply, or has none, one more
example holds all its turns with nothing to train on, so that no turn is lost.

A turn is written as ``<|role|>text<|end|>``.  Texts may hold anything: in them a
backslash is doubled and ``<|`` becomes ``<\\|``, so a marker is always a marker and
the texts can be read back.  Roles escape every ``|``.

Turns are sorted by number; turns of equal number by role and text, so repeated rows
are repeated turns.  Null texts and roles are empty, a null conversation id is an id of
its own.  A conversation has to fit in one row, as each of its examples does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.corpus import read_table

END = "<|end|>"
TURN = r"(?s)<\|((?:[^|\\]|\\.)*+)\|>((?:[^<]|<(?!\|))*+)<\|end\|>"


def escaped(text: Column, marker: str) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit(marker), F.lit(marker.replace("|", "\\|")))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def reply_examples(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", trainable: str = "assistant") -> DataFrame:
    """``(conversation, n_turns, formatted, loss_start, loss_end, complete)``:
    the example, the trainable part of it in code points (from 0, end exclusive),
    and whether it holds all turns of the conversation."""
    filled = lambda c: F.coalesce(F.col(c), F.lit(""))
    ordered = turns.groupBy(F.col(conversation).alias("conversation")).agg(
        F.sort_array(F.collect_list(F.struct(F.col(turn).alias("turn"), filled(role).alias("role"), filled(text).alias("text")))).alias("turns")
    )
    written = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit("<|"), escaped(t["role"], "|"), F.lit("|>")).alias("head"), escaped(t["text"], "<|").alias("body"), (t["role"] == trainable).alias("reply")
    ))
    written = ordered.select("conversation", written.alias("turns"))
    replies = F.filter(F.transform("turns", lambda t, i: F.when(t["reply"] | (i == F.size("turns") - 1), i + 1)), lambda i: i.isNotNull())
    examples = written.select("conversation", "turns", F.explode(replies).alias("n_turns"))
    last = F.element_at("turns", F.col("n_turns"))
    before = F.array_join(F.transform(F.slice("turns", 1, F.col("n_turns") - 1), lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    parts = examples.select("conversation", "n_turns", (F.col("n_turns") == F.size("turns")).alias("complete"), before.alias("before"), last.alias("last"))
    start = F.length("before") + F.length("last.head")
    return parts.select(
        "conversation",
        "n_turns",
        F.concat("before", "last.head", "last.body", F.lit(END)).alias("formatted"),
        start.alias("loss_start"),
        F.when(F.col("last.reply"), start + F.length("last.body")).otherwise(start).alias("loss_end"),
        "complete",
    )


def read_turns(formatted: Column) -> Column:
    """The turns of an example, as an array of ``(role, text)``."""
    found = F.arrays_zip(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(1)).alias("role"), F.regexp_extract_all(formatted, F.lit(TURN), F.lit(2)).alias("text"))
    return F.transform(found, lambda t: F.struct(unescaped(t["role"]).alias("role"), unescaped(t["text"]).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, digests of all its turns and of all that is trained on,
    read back from its examples."""
    read = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    examples = reply_examples(turns).select(
        "conversation",
        F.when(F.col("complete"), F.struct(F.size(read).cast("long").alias("n_turns"), F.sha2(F.array_join(read, ""), 256).alias("sha256"))).alias("all"),
        F.struct("n_turns", unescaped(F.expr("substring(formatted, loss_start + 1, loss_end - loss_start)")).alias("text")).alias("loss"),
        F.length("formatted").cast("long").alias("chars"),
    )
    whole = examples.groupBy("conversation").agg(F.max("all").alias("all"), F.sort_array(F.collect_list("loss")).alias("losses"), F.sum("chars").alias("formatted_chars"))
    whole = whole.withColumn("loss", F.array_join("losses.text", ""))
    return whole.select(
        F.col("conversation").alias("conv_id"),
        F.col("all.n_turns").alias("n_turns"),
        F.col("all.sha256").alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def conversation_examples(spark: SparkSession, root: str) -> DataFrame:
    return conversation_digests(read_table(spark, root, "conversations"))
