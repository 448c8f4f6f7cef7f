"""Chat formatting: conversations become text segments with loss flags.

A template states, as plain data, which role may follow which, the control
strings around every turn, and whose words the model learns. A finite-state
machine walks over the roles of each conversation and reports the first turn
that is out of order. Control strings inside a text are escaped, so a text can
neither end its own turn nor open another, and the formatted text can be read
back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlake.llm.text import present

ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """How a conversation is written. No control string may hold a backslash."""

    opens: str = "<|turn|>"
    says: str = "<|says|>"
    ends: str = "<|end|>"
    #: Control strings of other common formats, escaped as well.
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
    learned: tuple[str, ...] = ("assistant",)
    #: The roles that may follow each state; a state is the role just heard.
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    last: tuple[str, ...] = ("assistant",)

    @property
    def control(self) -> tuple[str, ...]:
        return (self.opens, self.says, self.ends, *self.reserved)


DEFAULT = ChatTemplate()


def escape(text: Column, template: ChatTemplate = DEFAULT) -> Column:
    """Break every control string in ``text`` with a backslash after its first character."""
    text = F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE * 2))
    for mark in template.control:
        text = F.replace(text, F.lit(mark), F.lit(mark[0] + ESCAPE + mark[1:]))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _first_fault(roles: Column, template: ChatTemplate) -> Column:
    """Position, from 0, of the first role out of order; null if there is none."""
    allowed = [f"{state}>{role}" for state, roles_ in template.follows.items() for role in roles_]
    start = F.struct(F.lit("start").alias("state"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("fault"))

    def step(seen: Column, role: Column) -> Column:
        fits = F.concat(seen["state"], F.lit(">"), role).isin(allowed)
        return F.struct(
            role.alias("state"),
            (seen["at"] + 1).alias("at"),
            F.coalesce(seen["fault"], F.when(~fits, seen["at"])).alias("fault"),
        )

    def end(seen: Column) -> Column:
        return F.coalesce(seen["fault"], F.when(~seen["state"].isin(*template.last), seen["at"]))

    return F.aggregate(roles, start, step, end)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` (text and loss flag
    in order), ``formatted`` (their texts joined), ``first_fault`` and ``valid``.

    Rows are taken by turn number; rows with the same number follow by role and
    text, and repeated rows stay. Null roles and texts count as empty. An
    unknown or empty role is out of order. ``first_fault`` is the number of
    turns when the conversation stops before a role that may end it. A
    conversation out of order is still formatted; filter on ``valid``. Rows
    with a null conversation id form one conversation. A conversation has to
    fit in one row, as its formatted text does.
    """
    said = F.struct(F.col(turn_col).alias("turn"), present(role_col).alias("role"), present(text_col).alias("text"))
    chats = turns.groupBy(F.col(conv_col).alias("conv_id")).agg(F.array_sort(F.collect_list(said)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written(turn: Column) -> Column:
        return F.array(
            segment(F.concat(F.lit(template.opens), escape(turn["role"], template), F.lit(template.says)), F.lit(False)),
            segment(escape(turn["text"], template), turn["role"].isin(*template.learned)),
            segment(F.lit(template.ends), F.lit(False)),
        )

    return (
        chats.withColumn("segments", F.flatten(F.transform("turns", written)))
        .withColumn("first_fault", _first_fault(F.transform("turns", lambda t: t["role"]), template))
        .select(
            "conv_id",
            "segments",
            F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
            "first_fault",
            F.col("first_fault").isNull().alias("valid"),
        )
    )


def read_chat(formatted: Column, template: ChatTemplate = DEFAULT) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    turns = F.split(formatted, re.escape(template.ends))

    def turn(written: Column) -> Column:
        halves = F.split(F.substring(written, len(template.opens) + 1, 2**31 - 1), re.escape(template.says))
        return F.struct(unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text"))

    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), turn)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: unescape(s["text"])), "")
