"""Chat formatting: conversations as training text with loss flags.

A template declares how each role's turn is marked, which roles may follow
which, and whose words are trained on.  A finite-state machine walks the turns
and emits segments (text, loss flag); their concatenation is the formatted
conversation.  Marks inside a turn's own words are escaped, so the formatted
text can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ESCAPE = "\\"
TURN = "struct<role:string,text:string>"
SEGMENT = "struct<text:string,loss:boolean>"


@dataclass(frozen=True)
class ChatTemplate:
    """``open`` holds {role}; ``follows`` maps a state (a role, or "" at the start) to the roles allowed next."""
    open: str = "### {role}: "
    close: str = "</turn>\n"
    trained: tuple[str, ...] = ("assistant",)
    follows: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant", "user")

    def __post_init__(self) -> None:
        head, end = self.around_role
        if not head or not end or not self.close:
            raise ValueError("a template needs text before and after {role}, and a closing mark")
        for stop in (end, self.close):
            for mark in (head, end, self.close):
                if ESCAPE in mark or (stop in mark and stop != mark) or any(
                        mark.endswith(stop[:n]) for n in range(1, min(len(mark), len(stop)))):
                    raise ValueError(f"{mark!r} cannot be told from the start of {stop!r}")

    @cached_property
    def around_role(self) -> tuple[str, str]:
        return self.open.partition("{role}")[::2]

    def _marks(self, *more: str) -> str:
        return "|".join(map(re.escape, (ESCAPE, self.around_role[0], self.close, *more)))

    def escape(self, text: str, *more: str) -> str:
        """Put the escape before itself and before every mark."""
        return re.sub(self._marks(*more), lambda m: ESCAPE + m[0], text)

    def unescape(self, text: str, *more: str) -> str:
        return re.sub(f"{re.escape(ESCAPE)}({self._marks(*more)})", lambda m: m[1], text)

    def segments(self, turns: Iterable[tuple[str, str]]) -> tuple[list[tuple[str, bool]], int | None]:
        """Segments of all turns, and the number of the first turn out of order (None if the order is valid).

        A conversation that ends in a state not in ``final`` is out of order at its end.
        """
        (head, end), out, state, wrong, n = self.around_role, [], "", None, -1
        for n, (role, text) in enumerate(turns):
            if wrong is None and role not in self.follows.get(state, ()):
                wrong = n
            out += [(head + self.escape(role, end) + end, False), (self.escape(text), role in self.trained), (self.close, False)]
            state = role
        return out, n + 1 if wrong is None and state not in self.final else wrong

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """The turns (role, text) of a formatted conversation."""
        head, end = self.around_role
        until = lambda stop, *more: (f"((?:{re.escape(ESCAPE)}(?:{self._marks(*more)})|(?!{re.escape(stop)})[^{re.escape(ESCAPE)}])*+)"
                                     + re.escape(stop))
        turn = re.compile(re.escape(head) + until(end, end) + until(self.close), re.S)
        turns, at = [], 0
        while at < len(formatted):
            found = turn.match(formatted, at)
            if not found:
                raise ValueError(f"no turn at character {at}")
            turns.append((self.unescape(found[1], end), self.unescape(found[2])))
            at = found.end()
        return turns


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, segments (text and loss flag; concatenated they are the
    formatted text) and wrong_turn: the number from 0 of the first turn that
    breaks the template's order, null if none does.  Such conversations are
    formatted all the same.  Turns are ordered by number, null first, ties by
    role and text; a null role or text counts as empty; repeated rows are
    turns of their own, and rows without conv_id are one conversation.  Other
    columns are ignored.
    """
    @F.pandas_udf(f"segments array<{SEGMENT}>, wrong_turn int")
    def run(chats: pd.Series) -> pd.DataFrame:
        made = [template.segments((t["role"], t["text"]) for t in chat) for chat in chats]
        return pd.DataFrame({"segments": [[{"text": s, "loss": on} for s, on in parts] for parts, _ in made],
                             "wrong_turn": pd.array([wrong for _, wrong in made], "Int32")})

    plain = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(plain)).alias("chat"))
    return chats.select("conv_id", run("chat").alias("made")).select("conv_id", "made.*")


def read_chats(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Add turns (role, text) read back from the segments' text, and trained: all text under the loss flag, unescaped."""
    @F.pandas_udf(f"turns array<{TURN}>, trained string")
    def run(text: pd.Series, trained: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"turns": [[{"role": r, "text": t} for r, t in template.parse(x)] for x in text],
                             "trained": ["".join(map(template.unescape, x)) for x in trained]})

    text = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"])
    return formatted.select("*", run(text, trained).alias("read")).select("*", "read.*").drop("read")
