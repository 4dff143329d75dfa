"""Format conversations as training examples, one per assistant turn.

Prefix-target expansion: each assistant turn becomes its own example, with all
turns before it as context and only its own text trainable.  A turn is written
as ``<|turn|>role<|text|>text<|end|>``.  Control strings all hold ``<|``; where a
role or text has that pair of characters, a backslash is put between them (and
one more where backslashes already stand there), which undoes exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    """``text`` without any ``<|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def chat_examples(turns: DataFrame, trainable_role: str = "assistant", conversation_col: str = "conv_id",
                  turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Training examples of all conversations.

    Returns the conversation id, ``last_turn`` (the position of its last turn),
    ``text``, and the trainable part of it in characters: ``loss_start`` and
    ``loss_length``.  Turns after the last assistant turn, and conversations
    without one, form a last example with nothing trainable, so that the
    examples hold every turn.

    Turns are ordered by number, a missing number first, then by role and
    text; repeated rows are turns of their own.  Null roles and texts are
    written as empty.  Rows without a conversation id are one conversation.
    Other columns are ignored; an empty table gives no rows.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    written = turns.select(F.col(conversation_col).alias("id"), F.struct(
        F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text")).alias("t"))
    chats = written.groupBy("id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    rendered = chats.select("id", F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"),
        escape(t["text"]).alias("body"),
        (t["role"] == trainable_role).alias("trainable"))).alias("turns"))
    each = rendered.select("id", "turns", F.posexplode("turns").alias("at", "turn")).filter(
        F.col("turn.trainable") | (F.col("at") == F.size("turns") - 1))
    context = F.array_join(F.transform(
        F.slice("turns", F.lit(1), F.col("at")),
        lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    opened = each.select("id", "at", "turn", F.concat(context, F.col("turn.head")).alias("before"))
    return opened.select(
        F.col("id").alias(conversation_col), F.col("at").alias("last_turn"),
        F.concat("before", "turn.body", F.lit(END)).alias("text"),
        F.length("before").alias("loss_start"),
        F.when(F.col("turn.trainable"), F.length("turn.body")).otherwise(0).alias("loss_length"))


def read_turns(text: Column) -> Column:
    """The (role, text) turns written in an example's text, as an array of structs."""
    pieces = F.slice(F.split(text, r"<\|end\|>"), F.lit(1), F.size(F.split(text, r"<\|end\|>")) - 1)
    return F.transform(pieces, lambda piece: F.struct(
        unescape(F.substring_index(F.substring(piece, len(TURN) + 1, 1 << 30), TEXT, 1)).alias("role"),
        unescape(F.substring_index(piece, TEXT, -1)).alias("text")))


def trainable_text(text: Column, start: Column, length: Column) -> Column:
    """What stands under an example's loss mask, unescaped."""
    return unescape(F.substring(text, start + 1, length))


def conversation_digests(examples: DataFrame, conversation_col: str = "conv_id") -> DataFrame:
    """Check figures of conversations, read back from their examples.

    Per conversation: ``n_turns``; ``turns_sha256`` over role, newline, text and
    newline of every turn; ``loss_chars`` and ``loss_sha256`` of all trainable
    text in order; ``formatted_chars`` of all examples.
    """
    loss = trainable_text(F.col("text"), F.col("loss_start"), F.col("loss_length"))
    read = (examples.select(conversation_col, "last_turn", "text", loss.alias("loss"))
                    .groupBy(conversation_col)
                    .agg(F.max(F.struct("last_turn", "text")).alias("whole"),
                         F.sort_array(F.collect_list(F.struct("last_turn", "loss"))).alias("losses"),
                         F.sum(F.length("text")).alias("formatted_chars")))
    read = read.select(conversation_col, read_turns(F.col("whole.text")).alias("turns"),
                       F.array_join(F.col("losses.loss"), "").alias("loss"), "formatted_chars")
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(conversation_col, F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
