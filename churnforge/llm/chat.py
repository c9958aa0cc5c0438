"""Chat formatting: conversations as marked text with a loss flag on every segment.

A template declares, as data, how a turn is laid out, which roles are learned
from and which role may follow which.  The order of turns is checked by a
finite-state machine whose states are the roles.  Texts and role names may hold
the template's own control strings: those get a joiner after their first
character (one more if they have some already), so that only the template's
marks read as marks, and reading back takes one joiner away again.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Word joiner, a character without width.
JOINER = "\u2060"

START = "(start)"


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around the role and the text of a turn, learned roles, and roles that may follow each state."""

    before_role: str = "<|im_start|>"
    before_text: str = "<|im_sep|>"
    after_text: str = "<|im_end|>"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    ends: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        marks = self.controls
        overlap = any(a[-n:] == b[:n] for a in marks for b in marks for n in range(1, min(len(a), len(b)) + (a != b)))
        if overlap or any(a != b and a in b for a in marks for b in marks) or any(len(m) < 2 or JOINER in m for m in marks):
            raise ValueError("control strings must have two characters or more and must not overlap")

    @property
    def controls(self) -> tuple[str, str, str]:
        return self.before_role, self.before_text, self.after_text

    def _pattern(self, joiners: str) -> str:
        """Any control string with joiners after its first character, in three groups."""
        heads = "|".join(f"{re.escape(m[0])}(?={JOINER}*{re.escape(m[1:])})" for m in self.controls)
        return f"({heads}){joiners}({JOINER}*)"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._pattern(""), f"$1{JOINER}$2")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._pattern(JOINER), "$1$2")


def format_conversations(messages: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: (conv_id, segments, in_order).

    ``messages`` has conv_id, turn, role and text.  ``segments`` is an array of
    (text, loss): their texts joined are the formatted conversation, and
    ``loss`` marks exactly the texts of learned roles.  ``in_order`` tells
    whether the roles pass the template's state machine; conversations that
    don't are formatted all the same.

    Turns are ordered by ``turn``, nulls first, ties by role and text; repeated
    rows are repeated turns.  A null role or text is empty (an empty role is
    never in order).  Rows without conv_id are one conversation without id.
    Other columns are ignored.
    """
    clean = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    turns = clean.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull(), "turn", "role", "text"))).alias("turns"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    no = F.lit(False)

    def turn_segments(turn: Column) -> Column:
        role = turn["role"]
        opening = F.concat(F.lit(template.before_role), template.escape(role), F.lit(template.before_text))
        return F.array(
            segment(opening, no),
            segment(template.escape(turn["text"]), role.isin(*template.learned)),
            segment(F.lit(template.after_text), no),
        )

    steps = [f"{state}\n{role}" for state, roles in template.follows.items() for role in roles]
    # The state is the last role, or null once a role came that may not follow.
    move = lambda state, turn: F.when(F.concat_ws("\n", state, turn["role"]).isin(*steps), turn["role"])
    last = F.aggregate("turns", F.lit(START), move)
    return turns.select(
        "conv_id",
        F.flatten(F.transform("turns", turn_segments)).alias("segments"),
        F.coalesce(last.isin(*template.ends), no).alias("in_order"),
    )


def formatted_text(segments: Column) -> Column:
    """The formatted conversation as one string."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss flags, as it was before it was escaped."""
    flagged = F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: template.unescape(s["text"]))
    return F.array_join(flagged, "")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Read a formatted conversation back: an array of (role, text)."""
    split = lambda text, mark: F.split(text, re.escape(mark))
    parts = split(formatted, template.after_text)
    turns = F.slice(parts, 1, F.size(parts) - 1)

    def turn(part: Column) -> Column:
        role_and_text = split(F.substring(part, len(template.before_role) + 1, 1 << 30), template.before_text)
        return F.struct(
            template.unescape(role_and_text[0]).alias("role"), template.unescape(role_and_text[1]).alias("text")
        )

    return F.transform(turns, turn)
