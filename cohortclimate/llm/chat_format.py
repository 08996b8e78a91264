"""Turn conversations into training examples, one per assistant reply.

Every assistant turn becomes its own example: all turns before it are context
and only the reply is trainable. A turn is written as
``<|im_start|>role<|message|>text<|im_end|>``. Control strings inside roles and
texts, also those of other common chat templates, are broken up by a backslash
after their first character, which ``unescape`` takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, END = "<|im_start|>", "<|message|>", "<|im_end|>"
# What follows the first character of a control string: <|...|>, <s>, </s>, [INST], [/INST],
# <<SYS>>, <</SYS>>.
_REST = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
_TURN = r"(?s)<\|im_start\|>(.*?)<\|message\|>(.*?)<\|im_end\|>"


def escape(text: Column) -> Column:
    """Break up control strings; text that already looks broken up gains a backslash too."""
    return F.regexp_replace(text, r"([<\[]\\*)" + _REST, r"$1\\")


def unescape(text: Column) -> Column:
    """Exact inverse of ``escape``."""
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _REST, "$1")


def reply_examples(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text", reply_role: str = "assistant") -> DataFrame:
    """One row per assistant turn, with its context and the trainable part.

    Columns: the conversation id, ``example`` (from 0), ``formatted``, and
    ``loss_start`` (from 1) and ``loss_length``, the characters that are
    trainable. Turns after the last reply, or of a conversation without one,
    form a last example without a trainable part, so no turn is lost.

    Turns are ordered by ``turn``, nulls first, and repeated numbers by role
    and text; repeated rows are repeated turns. Null roles and texts count as
    empty. Conversations are put together in one row and must fit into it.
    """
    part = lambda name: escape(F.coalesce(F.col(name), F.lit("")))
    written = F.concat(F.lit(START), part(role), F.lit(MESSAGE), part(text), F.lit(END))
    one = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                   F.coalesce(F.col(text), F.lit("")).alias("text"), written.alias("written"),
                   F.char_length(part(text)).alias("length"))
    talks = turns.groupBy(F.col(conversation).alias(conversation)).agg(
        F.sort_array(F.collect_list(one)).alias("_turns"))
    last = F.size("_turns") - 1
    ends = F.filter(F.sequence(F.lit(0), last), lambda i: (
        (F.get("_turns", i)["role"] == reply_role) | (i == last)))
    target = F.get("_turns", F.col("_end"))
    trainable = target["role"] == reply_role
    before_end = F.char_length("formatted") - len(END)
    return (talks.select(conversation, "_turns", F.posexplode(ends).alias("example", "_end"))
            .select(conversation, "example",
                    F.array_join(F.slice(F.col("_turns.written"), 1, F.col("_end") + 1), "")
                    .alias("formatted"),
                    F.when(trainable, target["length"]).otherwise(0).alias("loss_length"))
            .select(conversation, "example", "formatted",
                    (before_end - F.col("loss_length") + 1).alias("loss_start"), "loss_length"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted example, as they were before formatting."""
    return F.transform(
        F.arrays_zip(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(1)).alias("role"),
                     F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(2)).alias("text")),
        lambda t: F.struct(unescape(t["role"]).alias("role"), unescape(t["text"]).alias("text")))


def read_trainable() -> Column:
    """The trainable text of an example row, as it was before formatting."""
    return unescape(F.substring("formatted", F.col("loss_start"), F.col("loss_length")))


def conversation_digests(examples: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What a reader of the examples gets back per conversation, for comparing with the source.

    Columns: the conversation id, ``n_turns``, ``turns_sha256`` over role,
    newline, text, newline of each turn, ``loss_chars`` and ``loss_sha256`` of
    all trainable text in order, and ``formatted_chars`` of all examples.
    """
    merged = examples.groupBy(conversation).agg(
        F.max(F.struct("example", "formatted"))["formatted"].alias("whole"),
        F.sort_array(F.collect_list(F.struct("example", read_trainable().alias("text")))).alias("loss"),
        F.sum(F.char_length("formatted").cast("long")).alias("formatted_chars"))
    loss = F.array_join("loss.text", "")
    return (merged.withColumn("_read", read_turns(F.col("whole")))
            .select(conversation, F.size("_read").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("_read", lambda t: F.concat(
                        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.char_length(loss).cast("long").alias("loss_chars"),
                    F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars"))
