"""Formatting conversations for chat training with a declarative template.

A finite-state machine over the roles checks the order of turns, and every turn
becomes three text segments, of which those that a model should learn carry a
loss flag. Everything is built from Spark's own functions.

Control strings inside a text are broken up by a backslash after their first
character, and the text's own backslashes are doubled, so the formatted text can
be split at its control strings and read back exactly. A null text is empty, a
null role reads as an empty one. Rows without a conversation id form one
conversation of their own. Turns with one number are ordered by role and text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written, which roles are learnt, and who may follow whom."""

    open_role: str = "[INST]"
    close_role: str = "[/INST]"
    end_turn: str = "</s>"
    learnt: tuple[str, ...] = ("assistant",)
    #: state and role -> next state; the state is the role that spoke last.
    moves: dict[tuple[str, str], str] = field(
        default_factory=lambda: {
            ("start", "system"): "system",
            ("start", "user"): "user",
            ("system", "user"): "user",
            ("user", "assistant"): "assistant",
            ("assistant", "user"): "user",
        }
    )
    final: tuple[str, ...] = ("assistant",)

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.open_role, self.close_role, self.end_turn)


LLAMA_STYLE = ChatTemplate()


def escape(text: Column, template: ChatTemplate) -> Column:
    """The text with no control string in it, reversibly."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in template.controls:
        out = F.replace(out, F.lit(control), F.lit(control[0] + "\\" + control[1:]))
    return out


def unescape(text: Column) -> Column:
    """What :func:`escape` was given: a pair of backslashes is one, a single one none."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def turn_order(roles: Column, template: ChatTemplate) -> Column:
    """Whether the template's state machine accepts the roles of a conversation."""
    moves = F.create_map(*(F.lit(x) for (state, role), to in template.moves.items() for x in (f"{state}>{role}", to)))
    step = lambda state, role: F.coalesce(F.try_element_at(moves, F.concat(state, F.lit(">"), role)), F.lit("refused"))
    return F.aggregate(roles, F.lit("start"), step).isin(*template.final)


def format_conversations(turns: DataFrame, template: ChatTemplate = LLAMA_STYLE) -> DataFrame:
    """Per conversation: ``conv_id``, ``valid_order`` and ``segments``.

    ``segments`` is the formatted text in order, as (text, loss) pairs.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def written(t: Column) -> Column:
        head = F.concat(F.lit(template.open_role), escape(t["role"], template), F.lit(template.close_role))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(t["text"], template).alias("text"), t["role"].isin(*template.learnt).alias("loss")),
            F.struct(F.lit(template.end_turn).alias("text"), F.lit(False).alias("loss")),
        )

    return talks.select(
        "conv_id",
        turn_order(F.transform("turns", lambda t: t["role"]), template).alias("valid_order"),
        F.flatten(F.transform("turns", written)).alias("segments"),
    )


def read_back(formatted: Column, template: ChatTemplate) -> Column:
    """The (role, text) pairs of a formatted conversation."""
    ended = F.split(formatted, r"\Q" + template.end_turn + r"\E")
    halves = F.transform(F.slice(ended, F.lit(1), F.size(ended) - 1), lambda t: F.split(t, r"\Q" + template.close_role + r"\E"))
    return F.transform(
        halves,
        lambda h: F.struct(
            unescape(F.substring(h[0], F.lit(len(template.open_role) + 1), F.length(h[0]))).alias("role"),
            unescape(h[1]).alias("text"),
        ),
    )


def conversation_digests(turns: DataFrame, template: ChatTemplate = LLAMA_STYLE) -> DataFrame:
    """Sizes and digests of every conversation, read back from its formatted text."""
    made = format_conversations(turns, template).select(
        "conv_id",
        "valid_order",
        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        unescape(F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), "")).alias("learnt"),
    )
    read = made.withColumn("turns", read_back(F.col("formatted"), template))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "valid_order",
    )
