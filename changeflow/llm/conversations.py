"""Repair of conversations whose messages are damaged or out of turn.

A whole conversation may begin with a system message and then alternates between
user and assistant, the assistant having the last word. The cheapest edits that
bring one into this form are found by following, message by message, the best
way to stand at each place of the alternation. The edits so far are strings that
share their beginnings (see ``edits``), so equally cheap ways are compared
quickly, and the first in the alphabet wins.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.edits import EditStrings
from changeflow.llm.tables import SLICE_BYTES, slices

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
RELABEL, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5  # what edits and messages left without an end cost

# Places in a conversation: at its start, after the system, the user, the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEXT = (USER, USER, ASSISTANT, USER)  # where a message made to fit leads
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL_PAIRS = frozenset(("su", "ua", "au"))

Message = tuple[str, str]  # role, text
Best = dict[int, tuple[int, int]]  # the cost and the edits of the best way to each place


def faults(messages: Iterable[Message]) -> list[str]:
    """The first fault of each message: ``blank``, ``duplicate`` (of an earlier one), ``truncated`` or none (empty)."""
    seen: set[Message] = set()
    found = []
    for message in messages:
        text = message[1].rstrip(WHITE_SPACE)
        if not text:
            found.append("blank")
        elif message in seen:
            found.append("duplicate")
        else:
            found.append("" if text.endswith(SENTENCE_ENDS) else "truncated")
        seen.add(message)
    return found


def _offer(best: Best, strings: EditStrings, place: int, cost: int, edits: int, edit: str) -> None:
    known = best.get(place)
    if known is None or cost <= known[0]:
        longer = strings.longer(edits, edit)
        if known is None or cost < known[0] or strings.before(longer, known[1]):
            best[place] = cost, longer


def _with_inserts(best: Best, strings: EditStrings) -> Best:
    for _ in range(2):  # two added messages lead from any place to any other
        for place, (cost, edits) in list(best.items()):
            _offer(best, strings, NEXT[place], cost + INSERT, edits, "I")
    return best


def cheapest_edits(roles: Iterable[str], found: Iterable[str]) -> tuple[int, str]:
    """Cost and edits, one letter each, of the cheapest repair of messages with these roles and faults.

    Keep, Relabel (to user or assistant), Delete and Insert. Blank and duplicate
    messages are always deleted. Among equally cheap repairs the first in
    alphabetical order is chosen.
    """
    strings = EditStrings()
    best = _with_inserts({START: (0, 0)}, strings)
    for role, fault in zip(roles, found, strict=True):
        after: Best = {}
        for place, (cost, edits) in best.items():
            _offer(after, strings, place, cost + DELETE, edits, "D")
            if fault in ("", "truncated"):
                stay = cost + (UNFINISHED if fault else 0)
                _offer(after, strings, NEXT[place], stay + RELABEL, edits, "R")
                if (place, role[:1]) in KEPT:
                    _offer(after, strings, KEPT[place, role[:1]], stay, edits, "K")
        best = _with_inserts(after, strings)
    cost = min(best[p][0] for p in (START, ASSISTANT) if p in best)
    ends = [best[p][1] for p in (START, ASSISTANT) if p in best and best[p][0] == cost]
    chosen = ends[0] if len(ends) == 1 or strings.before(*ends) else ends[1]
    return cost, strings.text(chosen)


def edited(messages: Iterable[Message], edits: str) -> list[Message]:
    """``messages`` after ``edits``; added ones have an empty text."""
    out, place, left = [], START, iter(messages)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "K":
            place = KEPT[place, role[:1]]
        elif edit != "D":
            place = NEXT[place]
            role = ROLES[place]
        if edit != "D":
            out.append((role, text))
    return out


def _report(turns: list[int | None], messages: list[Message]) -> dict:
    found = faults(messages)
    cost, audit = cheapest_edits((role for role, _ in messages), found)
    known = {t for t in turns if t is not None}
    initials = [role[:1] for role, _ in messages]
    return {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        **{fault: found.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in LEGAL_PAIRS for a, b in itertools.pairwise(initials)),
        "cost": cost, "audit": audit,
        "messages": [{"role": role, "text": text} for role, text in edited(messages, audit)],
    }


REPORT = pa.schema([
    ("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
    ("audit", pa.string()), ("messages", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
])


def repaired(conversations: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong, the cheapest repair and the repaired ``messages``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are left out. Messages follow ``turn``, null first, and among equal
    turns role and text. ``gaps`` counts turns missing between the first and the
    last; ``illegal`` neighbours that break the alternation. A null role or text
    is empty. Rows without a ``conv_id`` are one conversation.

    Spark brings the rows of a conversation together in order. A conversation is
    one row of the result, and a task holds one at a time.
    """
    rows = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordered = itertools.chain.from_iterable(
            zip(*(part[c].to_pylist() for c in ("conv_id", "turn", "role", "text")), strict=True) for part in slices(batches, "text"))
        out, held = [], 0
        for conv_id, some in itertools.groupby(ordered, key=lambda row: row[0]):
            _, turns, roles, texts = zip(*some, strict=True)
            out.append({"conv_id": conv_id, **_report(list(turns), list(zip(roles, texts, strict=True)))})
            held += sum(map(len, texts)) + 1000
            if held > SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(out, REPORT)
                out, held = [], 0
        yield pa.RecordBatch.from_pylist(out, REPORT)

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        run, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "messages array<struct<role: string, text: string>>")
