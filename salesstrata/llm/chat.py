r"""Chat conversations as training text that can be read back exactly.

A turn is written as ``### Role: text`` and ends with ``</turn>`` on a line of
its own.  A text may hold such marks itself.  Each turn is therefore parsed
again right after it is written; if the parser recovers something else, every
mark in the text gets a backslash more than it had, which the parser takes
away.  Texts without conflicts stay as they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstrata.llm.tables import text_batches

LEARNED_ROLE = "assistant"
END = "\n</turn>\n"

# A role's name: letters, and other characters as \<hexadecimal code>;
HEAD = re.compile(r"### ((?:[A-Za-z]|\\[0-9a-f]+;)*): ")
# Marks with the backslashes before them. A mark without any belongs to the template.
MARK = re.compile(r"(?<!\\)(\\*+)(### (?:[A-Za-z]|\\[0-9a-f]+;)*+: |</turn>)")

FORMATTED = "conv_id bigint, text string, loss array<struct<start: int, end: int>>"
RECOVERED = "conv_id bigint, turns array<struct<role: string, text: string>>, learned string, characters bigint"


class Turn(NamedTuple):
    role: str
    text: str
    start: int  # where the text, still escaped, begins and ends
    end: int


def unescape(text: str) -> str:
    """The text as it was before it was escaped."""
    return MARK.sub(lambda m: m[0][1:] if m[1] else m[0], text)


def escape(text: str) -> str:
    return MARK.sub(lambda m: "\\" + m[0], text)


def write_turn(role: str, text: str) -> str:
    name = re.sub("[^a-z]", lambda m: f"\\{ord(m[0]):x};", role)
    return f"### {name[:1].upper()}{name[1:]}: {text}{END}"


def parse(text: str) -> list[Turn] | None:
    """The turns of a formatted text, or None if it breaks the grammar."""
    turns, at = [], 0
    while at < len(text):
        head = HEAD.match(text, at)
        mark = next((m for m in MARK.finditer(text, head.end()) if not m[1]), None) if head else None
        end = mark.start() - 1 if mark else -1
        if not head or end < head.end() or not text.startswith(END, end):
            return None
        name = head[1][:1].lower() + head[1][1:]
        role = re.sub(r"\\([0-9a-f]+);", lambda m: chr(int(m[1], 16)), name)
        turns.append(Turn(role, unescape(text[head.end() : end]), head.end(), end))
        at = end + len(END)
    return turns


def _same(turns: list[Turn] | None, source: list[tuple[str, str]]) -> bool:
    return turns is not None and [t[:2] for t in turns] == source


def render(source: list[tuple[str, str]]) -> tuple[str, list[Turn]]:
    """A conversation of (role, text) as one text, and its turns as the parser finds them there."""
    written = []
    for role, text in source:
        turn = write_turn(role, text)
        if not _same(parse(turn), [(role, text)]):
            turn = write_turn(role, escape(text))
        written.append(turn)
    whole = "".join(written)
    turns = parse(whole)
    if not _same(turns, source):
        raise ValueError("a conversation cannot be recovered from its formatted text")
    return whole, turns


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One training text per conversation, with the places of the texts to learn.

    ``conversations`` has ``conv_id, turn, role, text``; other columns are not
    read.  Rows follow one another by ``turn``, then role and text, null
    first; repeated rows are turns of their own.  A null role or text counts
    as empty, rows without a ``conv_id`` form one conversation, and an empty
    table gives an empty result.  A conversation becomes one row, so it has to
    fit a task's memory however long it is.  ``loss`` holds the code points
    of each assistant text, start included and end not.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(row)).alias("t"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [render(list(zip(*pair, strict=True))) for pair in zip(batch.roles, batch.texts, strict=True)]
            loss = [[{"start": t.start, "end": t.end} for t in turns if t.role == LEARNED_ROLE] for _, turns in done]
            yield pd.DataFrame({"conv_id": batch.conv_id.astype("Int64"), "text": [text for text, _ in done], "loss": loss})

    return text_batches(whole).select("conv_id", F.col("t.role").alias("roles"), F.col("t.text").alias("texts")).mapInPandas(write, FORMATTED)


def recover_conversations(formatted: DataFrame) -> DataFrame:
    """The turns of formatted conversations, all text to learn as it was before formatting, and the formatted length."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turns = [[{"role": t.role, "text": t.text} for t in parse(text)] for text in batch.text]
            learned = [
                "".join(unescape(text[s:e]) for s, e in zip(starts, ends, strict=True))
                for text, starts, ends in zip(batch.text, batch.starts, batch.ends, strict=True)
            ]
            yield pd.DataFrame({"conv_id": batch.conv_id.astype("Int64"), "turns": turns, "learned": learned, "characters": batch.text.map(len)})

    spans = [F.col("loss.start").alias("starts"), F.col("loss.end").alias("ends")]
    return text_batches(formatted).select("conv_id", "text", *spans).mapInPandas(read, RECOVERED)
