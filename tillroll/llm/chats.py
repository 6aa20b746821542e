"""Format conversations for training, with a mark on the text that a model is to learn.

The template writes each speaker's contribution as

    <|turn|>role<|text|>first text<|next|>second text<|end|>

Neighbouring turns of one role make one contribution.  Control strings inside roles and
texts get a backslash after their first character, so that no text can end its own turn
or open another's, and lose it again when the output is read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>\n"

# What follows the first character of a control string of this template and of other common ones.
CONTROL = r"(\||/?s>|/?INST\]|/?SYS>>)"


def escaped(text: Column) -> Column:
    """The text with its control strings defused."""
    return F.regexp_replace(text, r"(<|\[)(\\*)" + CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """The text as it was before :func:`escaped`."""
    return F.regexp_replace(text, r"(<|\[)\\(\\*)" + CONTROL, "$1$2$3")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def _contributions(turns: Column) -> Column:
    """Role and texts of each run of neighbouring turns with one role."""
    first = F.filter(
        F.sequence(F.lit(0), F.size(turns) - 1),
        lambda i: (i == 0) | (F.get(turns, i)["role"] != F.get(turns, F.greatest(i - 1, F.lit(0)))["role"]),
    )
    return _let(
        first,
        lambda starts: F.transform(
            starts,
            lambda start, i: F.struct(
                F.get(turns, start)["role"].alias("role"),
                F.transform(
                    F.slice(turns, start + 1, F.coalesce(F.get(starts, i + 1), F.size(turns)) - start), lambda turn: turn["text"]
                ).alias("texts"),
            ),
        ),
    )


def _segment(text: Column, learned: Column) -> Column:
    return F.struct(text.alias("text"), learned.alias("learned"))


def _segments(contribution: Column, learned_role: str) -> Column:
    """The template's own strings and the texts of one contribution, in order."""
    no, learned = F.lit(False), contribution["role"] == learned_role
    texts = F.transform(
        contribution["texts"],
        lambda text, i: F.array(_segment(F.when(i > 0, F.lit(NEXT)).otherwise(F.lit("")), no), _segment(escaped(text), learned)),
    )
    opening = _segment(F.concat(F.lit(TURN), escaped(contribution["role"]), F.lit(TEXT)), no)
    return F.concat(F.array(opening), F.flatten(texts), F.array(_segment(F.lit(END), no)))


def formatted_chats(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    learned_role: str = "assistant",
) -> DataFrame:
    """One row for each conversation: ``conv_id`` and ``segments``.

    The texts of the segments, joined, are the training text; ``learned`` marks those
    whose loss counts, which are the texts of ``learned_role`` and nothing else.  Turns are
    in the order of ``turn_col``, null first, and where that ties in the order of role and
    text; repeated rows stay.  A null role or text is empty.  A null id makes a
    conversation too, an empty table gives an empty result, and further columns are
    ignored.  A conversation is one record, so its turns have to fit into a task.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    gathered = turns.groupBy(F.col(conv_col).alias("conv_id")).agg(F.collect_list(turn).alias("turns"))
    segments = _let(F.sort_array("turns"), lambda t: F.flatten(F.transform(_contributions(t), lambda c: _segments(c, learned_role))))
    return gathered.select("conv_id", segments.alias("segments"))


def training_text(segments: Column) -> Column:
    """The text of a conversation as the model sees it."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parsed_chat(text: Column) -> Column:
    """Role and text of each turn, read back from a formatted conversation."""
    quoted = lambda mark: "\\Q" + mark + "\\E"
    contributions = F.filter(F.split(text, quoted(END)), lambda part: part != "")

    def turns(contribution: Column) -> Column:
        return _let(
            F.split(contribution, quoted(TEXT)),
            lambda parts: F.transform(
                F.split(parts[1], quoted(NEXT)),
                lambda t: F.struct(unescaped(F.substr(parts[0], F.lit(len(TURN) + 1))).alias("role"), unescaped(t).alias("text")),
            ),
        )

    return F.flatten(F.transform(contributions, turns))


def chat_digest(chats: DataFrame) -> DataFrame:
    """Sizes and digests of conversations, read back from what :func:`formatted_chats` made of them."""
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: unescaped(s["text"])), "")
    read = chats.select("conv_id", training_text(F.col("segments")).alias("text"), learned.alias("learned"))
    read = read.select("conv_id", "text", "learned", parsed_chat(F.col("text")).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"),
    )
