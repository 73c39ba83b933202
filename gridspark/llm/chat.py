"""Conversations as training text: every turn marked, and a mask of what the model learns from.

A text may itself hold the marks of the template, by accident or to deceive. So each turn is read
back with the template's own grammar before it counts as written. When that doesn't give the
turn's source, its control strings are escaped and it is read back again.

The grammar has no choices: a text is cut at its control strings, and each turn is an opening one,
plain text, and the closing one that belongs to it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The control strings around the texts of each role.
MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
# Any other role is named: the role stands between the first two, its text between the last two.
NAMED = ("<<ROLE>>", "<<TEXT>>", "<</TEXT>>")
LEARNED = "assistant"

_CONTROL = sorted({mark for pair in MARKS.values() for mark in pair} | set(NAMED))
_CUT = re.compile("(" + "|".join(map(re.escape, _CONTROL)) + ")")
# A control string, or one with backslashes after its first character. Escaping adds one more
# backslash to either, so taking one away always gives the source.
_PLAIN = re.compile("([<\\[])(\\\\*)(?=" + "|".join(re.escape(mark[1:]) for mark in _CONTROL) + ")")
_ESCAPED = re.compile(_PLAIN.pattern.replace("\\\\*", "\\\\+"))

_CHUNK = 256


class Unreadable(ValueError):
    """A text that doesn't follow the grammar."""


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[1] + m[2][1:], text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation as (role, text)."""
    roles = {opening: (role, closing) for role, (opening, closing) in MARKS.items()}
    parts = _CUT.split(formatted)
    turns, at = [], 0
    while at + 1 < len(parts):
        between, mark = parts[at], parts[at + 1]
        if mark == NAMED[0]:
            marks, text, role = NAMED, parts[at + 4 : at + 5], unescape(parts[at + 2])
        elif mark in roles:
            role, closing = roles[mark]
            marks, text = (mark, closing), parts[at + 2 : at + 3]
        else:
            raise Unreadable(f"{mark} without a beginning")
        stop = at + 2 * len(marks)
        if between or tuple(parts[at + 1 : stop : 2]) != marks:
            raise Unreadable(f"no turn that begins with {mark}")
        turns.append((role, unescape(text[0])))
        at = stop
    if parts[at]:
        raise Unreadable("text after the last turn")
    return turns


def _written(role: str, text: str) -> tuple[str, str, str]:
    if role in MARKS:
        return MARKS[role][0], text, MARKS[role][1]
    return NAMED[0] + role + NAMED[1], text, NAMED[2]


def write_turn(role: str, text: str) -> tuple[str, str, str]:
    """One turn as opening, text and closing, which together read back as exactly this turn."""
    for source in ((role, text), (role, escape(text)), (escape(role), escape(text))):
        turn = _written(*source)
        try:
            if parse("".join(turn)) == [(role, text)]:
                return turn
        except Unreadable:
            pass
    raise Unreadable(f"a turn of role {role!r} can't be written")


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """A conversation's text, and the ranges of code points in it that hold what the assistant says."""
    parts, learned, at = [], [], 0
    for role, text in turns:
        opening, said, closing = write_turn(role, text)
        start = at + len(opening)
        if role == LEARNED:
            learned.append({"start": start, "stop": start + len(said)})
        at = start + len(said) + len(closing)
        parts += [opening, said, closing]
    formatted = "".join(parts)
    if parse(formatted) != turns:
        raise Unreadable("the turns read back differ from their source")
    return formatted, learned


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _CHUNK):
            yield batch.slice(start, _CHUNK)


_RANGES = "array<struct<start: bigint, stop: bigint>>"
_TURNS = "array<struct<role: string, text: string>>"


def _arrow(kind: str) -> pa.DataType:
    fields = [("start", pa.int64()), ("stop", pa.int64())] if kind == _RANGES else [("role", pa.string()), ("text", pa.string())]
    return pa.list_(pa.struct(fields))


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _chunks(batches):
        done = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch.column("turns").to_pylist()]
        texts, learned = pa.array([x for x, _ in done], pa.string()), pa.array([x for _, x in done], _arrow(_RANGES))
        yield pa.RecordBatch.from_arrays([batch.column("id"), texts, learned], names=["id", "formatted", "learned"])


def format_conversations(
    rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One text for each conversation: ``conversation, formatted`` and ``learned``.

    ``learned`` lists the ranges of code points that count for the loss: each assistant text, in
    order, without its marks. :func:`read_conversations` gives the turns back.

    Turns go by ``turn``, nulls first; rows with the same ``turn`` all stay, in order of role and
    text. A null role or text counts as empty. Roles other than system, user and assistant are
    written out by name. Other columns are ignored, and an empty table gives no rows. A
    conversation is one row of the result, so its texts have to fit in one.
    """
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    whole = rows.groupBy(F.col(conversation).alias("id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    kind = whole.schema["id"].dataType.simpleString()
    return whole.mapInArrow(_format, f"id {kind}, formatted string, learned {_RANGES}").withColumnRenamed("id", conversation)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _chunks(batches):
        texts, learned = batch.column("formatted").to_pylist(), batch.column("learned").to_pylist()
        turns = [[{"role": role, "text": text} for role, text in parse(t or "")] for t in texts]
        said = ["".join(unescape(t[r["start"] : r["stop"]]) for r in ranges or ()) for t, ranges in zip(texts, learned)]
        columns = [batch.column("id"), batch.column("formatted"), pa.array(turns, _arrow(_TURNS)), pa.array(said, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "formatted", "turns", "learned_text"])


def read_conversations(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """The turns of formatted conversations, and all text under their loss mask.

    Takes the result of :func:`format_conversations`; returns ``conversation, formatted``,
    ``turns`` as (role, text) and ``learned_text``. A text that doesn't follow the template
    raises :class:`Unreadable`; a null one has no turns.
    """
    rows = formatted.select(F.col(conversation).alias("id"), "formatted", "learned")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_read, f"id {kind}, formatted string, turns {_TURNS}, learned_text string").withColumnRenamed("id", conversation)


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Formats all conversations and sums up what can be read back from the texts.

    One row for each ``conv_id``: its number of turns and their digest, the length and digest of
    the text that counts for the loss, and the length of the formatted text.
    """
    read = read_conversations(format_conversations(rows))
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
        F.length("learned_text").cast("bigint").alias("loss_chars"),
        F.sha2("learned_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
