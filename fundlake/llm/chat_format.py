"""Chat formatting: conversations to marked-up text segments with loss flags, and back.

A :class:`ChatTemplate` declares the markers, the roles under the loss mask and
the allowed turn order as a finite-state machine. Markers share one opening
string; inside roles and texts every occurrence of it gets an escape character
after its first character, so a text can never imitate a marker and
:func:`parse_chat` restores it exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.common import bind, whole_text


@dataclass(frozen=True)
class ChatTemplate:
    """Markers, loss roles and turn order; every marker must begin with ``opening``."""

    opening: str = "<|"
    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    # (state, role) -> next state; a conversation is in order if every turn has a transition.
    transitions: dict[tuple[str, str], str] = field(
        default_factory=lambda: {
            ("start", "system"): "system",
            ("start", "user"): "user",
            ("system", "user"): "user",
            ("user", "assistant"): "assistant",
            ("assistant", "user"): "user",
        }
    )
    final_states: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if len(self.opening) < 2 or "\\" in self.opening:
            raise ValueError("opening needs two characters or more, none of them a backslash")
        if not all(m.startswith(self.opening) for m in (self.turn, self.text, self.end)):
            raise ValueError("every marker must begin with the opening string")


DEFAULT = ChatTemplate()


def escape(text: Column, template: ChatTemplate = DEFAULT) -> Column:
    """Put one more backslash after the first character of each (already escaped) opening string."""
    first, rest = re.escape(template.opening[0]), re.escape(template.opening[1:])
    return F.regexp_replace(text, rf"({first}\\*+)(?={rest})", r"$1\\")


def unescape(text: Column, template: ChatTemplate = DEFAULT) -> Column:
    """The inverse of :func:`escape`."""
    first, rest = re.escape(template.opening[0]), re.escape(template.opening[1:])
    return F.regexp_replace(text, rf"({first}\\*)\\(?={rest})", "$1")


def _in_order(roles: Column, template: ChatTemplate) -> Column:
    """Run the state machine over the roles; a missing transition leads to a dead (null) state."""
    steps = F.create_map(*[F.lit(x) for (state, role), to in template.transitions.items() for x in (f"{state} {role}", to)])
    last = F.aggregate(roles, F.lit("start"), lambda state, role: F.element_at(steps, F.concat_ws(" ", F.coalesce(state, F.lit("")), role)))
    return F.coalesce(last.isin(*template.final_states), F.lit(False))


def format_conversations(
    turns: DataFrame, template: ChatTemplate = DEFAULT, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: the id column, ``in_order`` and ``segments``.

    ``segments`` is an array of (text, loss): a marker segment before each
    turn's text, the escaped text with the loss flag of its role, and an end
    marker. Turns come in the order of ``turn``; ties are ordered by role and
    text, null turn numbers first. Null roles and texts are empty strings.
    Rows with a null conversation id form one conversation. Conversations out
    of order are formatted too; callers drop them by ``in_order``.
    """
    one = F.struct(F.col(turn).alias("turn"), whole_text(F.col(role)).alias("role"), whole_text(F.col(text)).alias("text"))
    grouped = turns.groupBy(F.col(conv)).agg(F.sort_array(F.collect_list(one)).alias("turns"))

    def segments(x: Column) -> Column:
        head = F.concat(F.lit(template.turn), escape(x["role"], template), F.lit(template.text))
        loss = x["role"].isin(*template.loss_roles)
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(x["text"], template).alias("text"), loss.alias("loss")),
            F.struct(F.lit(template.end).alias("text"), F.lit(False).alias("loss")),
        )

    return grouped.select(
        conv,
        _in_order(F.col("turns.role"), template).alias("in_order"),
        F.flatten(F.transform("turns", segments)).alias("segments"),
    )


def formatted_text(segments: Column) -> Column:
    """The whole formatted string of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parse_chat(formatted: Column, template: ChatTemplate = DEFAULT) -> Column:
    """The turns, as an array of (role, text), read back from a formatted string."""
    pieces = F.split(formatted, re.escape(template.turn))
    bodies = F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0)))

    def parse(body: Column) -> Column:
        inner = F.split(F.substring(body, F.lit(1), F.length(body) - len(template.end)), re.escape(template.text))
        return bind(
            inner,
            lambda p: F.struct(unescape(p[0], template).alias("role"), unescape(p[1], template).alias("text")),
        )

    return F.transform(bodies, parse)


def loss_text(segments: Column, template: ChatTemplate = DEFAULT) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"], template)), "")


def conversation_digests(turns: DataFrame, template: ChatTemplate = DEFAULT) -> DataFrame:
    """Lengths and digests per conversation, all read back from the formatted segments."""
    chats = format_conversations(turns, template).withColumn("formatted", formatted_text(F.col("segments")))
    parsed = chats.select("conv_id", "in_order", "formatted", parse_chat(F.col("formatted"), template).alias("turns"), loss_text(F.col("segments"), template).alias("loss"))
    flat = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(flat, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "in_order",
    )
