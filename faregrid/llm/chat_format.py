"""Training examples from conversations: one per assistant turn, with all earlier turns as context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, SAYS, END = "<|begin|>", "<|says|>", "<|end|>"
# Strings that control this template or other common ones. In texts and roles a backslash after the first character
# takes their effect away; strings that already have backslashes there get one more.
CONTROL = r"(\|(?:begin|says|end|im_start|im_end|endoftext|eot_id)\||/?s>|/?INST\]|</?SYS>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, r"$1$2$3")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``example`` (from 0), ``text``, ``loss_start`` and ``loss_end``.

    Every assistant turn gives an example: all turns before it, then its reply,
    of which only the text between ``loss_start`` and ``loss_end`` (code
    points, end exclusive) is trainable. Turns after the last reply, or all
    turns of a conversation without one, form a last example with an empty
    loss range, so that examples hold every turn.

    Turns are ordered by ``turn``, null first, then by role and text; repeated
    rows are turns of their own. Null roles and texts count as empty. Rows
    with a null ``conv_id`` form one conversation. A conversation has to fit
    in a row, as its last example holds all of it.
    """
    turns = conversations.select(
        "conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text")).alias("said"))
    marked = (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
              .select("conv_id", "said", F.transform("said", lambda turn: F.concat(
                  F.lit(BEGIN), escape(turn["role"]), F.lit(SAYS), escape(turn["text"]), F.lit(END))).alias("marked")))
    last = F.size("said")
    ends = F.filter(F.sequence(F.lit(1), last),
                    lambda n: (n == last) | (F.element_at("said", n)["role"] == "assistant"))
    examples = marked.select("conv_id", "said", "marked", F.posexplode(ends).alias("example", "until"))
    reply = F.element_at("said", F.col("until"))
    loss_end = F.length("text") - len(END)
    return (examples.select("conv_id", "example", F.array_join(F.slice("marked", F.lit(1), F.col("until")), "").alias("text"),
                            F.when(reply["role"] == "assistant", F.length(escape(reply["text"]))).otherwise(0).alias("loss"))
            .select("conv_id", "example", "text", (loss_end - F.col("loss")).alias("loss_start"),
                    loss_end.alias("loss_end")))


def read_back(examples: DataFrame) -> DataFrame:
    """Turns and trainable text of each conversation, read from its formatted examples alone.

    The longest example holds all turns. ``turns`` has their roles and texts;
    ``loss_text`` joins what the loss ranges cover, in order and unescaped.
    """
    loss = F.struct("example", unescape(F.expr("substring(text, loss_start + 1, loss_end - loss_start)")).alias("text"))
    whole = examples.groupBy("conv_id").agg(
        F.max(F.struct("example", "text"))["text"].alias("text"), F.sort_array(F.collect_list(loss)).alias("loss"),
        F.sum(F.length("text")).cast("long").alias("formatted_chars"))
    pieces = F.filter(F.split("text", r"<\|end\|>"), lambda piece: piece != "")
    return whole.select(
        "conv_id", F.transform(pieces, lambda piece: F.struct(
            unescape(F.regexp_extract(piece, r"(?s)^<\|begin\|>(.*?)<\|says\|>", 1)).alias("role"),
            unescape(F.regexp_extract(piece, r"(?s)^<\|begin\|>.*?<\|says\|>(.*)$", 1)).alias("text"))).alias("turns"),
        F.array_join("loss.text", "").alias("loss_text"), "formatted_chars")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, counts and digests of the turns and trainable text that its examples give back."""
    said = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return read_back(format_conversations(conversations)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars")
