"""Repair of conversations whose turns are lost, repeated, empty, cut off or given to the wrong speaker.

A sound conversation is an optional system turn followed by pairs of a user and an assistant turn. The cheapest edits that lead there are
found as a lightest derivation (Knuth 1977). An item says that the rows up to a place are repaired and which speaker
came last. A rule derives the next item from this one and an edit. Its weight is the edit's cost and then its letter: neither can fall along a
derivation, so an agenda ordered by weight settles each item the first time it comes up, and ends with the first one that covers all rows.

Rows are sorted over all tasks and cut into pieces, so a very long conversation is repaired by many tasks. Each piece gives its lightest derivations
between all speakers, and these serve as the rules of a second agenda over the pieces of a conversation.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from recordflow.llm.tables import store

PIECE_ROWS = 256
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
BLANKS = " \t\n\v\f\r"
# The speaker of the last turn, "" before the first one, and who may follow.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}

# (speaker before, speaker after, cost, letters of the edits)
Rule = tuple[str, str, int, str]

PIECES = (
    "piece long, roles array<string>, texts array<string>, blank long, duplicate long, truncated long, illegal long, "
    "first_role string, last_role string, first_turn long, last_turn long, low long, turns long, "
    "rules array<struct<before: string, after: string, cost: long, edits: string>>"
)
REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repairs array<struct<piece: long, before: string, edits: string>>"
)


def derive(steps: list[list[Rule]], start: str, inserts: Iterable[Rule] = ()) -> Iterator[tuple[int, str, str, list[str]]]:
    """``(cost, edits, speaker, edits by step)`` of the lightest derivations over all steps, lightest first, one for each last speaker."""
    agenda = [(0, "", 0, start, None)]
    settled = set()
    inserts = list(inserts)
    while agenda:
        cost, edits, place, speaker, origin = item = heapq.heappop(agenda)
        if (place, speaker) in settled:
            continue
        settled.add((place, speaker))
        if place == len(steps):
            parts = []
            while item[4]:
                parts.append(item[1][len(item[4][1]) :])
                item = item[4]
            yield cost, edits, speaker, parts[::-1]
        for ahead, rules in ((0, inserts), (1, steps[place] if place < len(steps) else ())):
            for before, after, more, letters in rules:
                if before == speaker and (place + ahead, after) not in settled:
                    heapq.heappush(agenda, (cost + more, edits + letters, place + ahead, after, item))


INSERTS: list[Rule] = [(b, a, INSERT, "I") for b, may in NEXT.items() for a in may if a in ROLES]


def row_rules(initial: str, lost: bool, cut_off: bool) -> list[Rule]:
    """The edits that one row allows: a row that is ``lost`` can only be deleted."""
    rules: list[Rule] = [(s, s, DELETE, "D") for s in NEXT]
    if not lost:
        more = CUT_OFF if cut_off else 0
        rules += [(b, initial, more, "K") for b, may in NEXT.items() if initial and initial in may]
        rules += [(b, a, REROLE + more, "R") for b, a, _, _ in INSERTS]
    return rules


def apply_edits(before: str, edits: str, roles: list[str], texts: list[str]) -> list[tuple[str, str]]:
    """The repaired ``(role, text)`` turns of rows that follow the speaker ``before``."""
    out, row = [], 0
    for edit in edits:
        role, text = (roles[row], texts[row]) if edit != "I" else ("", "")
        row += edit != "I"
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES["a" if before == "u" else "u"]
        out.append((role, text))
        before = role[:1]
    return out


def _describe(number: int, rows: list[tuple], previous: tuple | None, starts: str | None) -> dict:
    """A piece of a conversation: its faults, its turns and its lightest repairs. ``previous`` is the row before, if this task has it."""
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    steps = []
    last = previous
    for row in rows:
        _, turn, role, text, again = row
        end = text.rstrip(BLANKS)
        fault = "blank" if not end else "duplicate" if again or (last and last[1:4] == row[1:4]) else "truncated" if end[-1] not in ".!?" else ""
        if fault:
            faults[fault] += 1
        steps.append(row_rules(role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
        last = row
    roles, turns = [r[2] for r in rows], [r[1] for r in rows if r[1] is not None]
    rules = [
        {"before": start, "after": after, "cost": cost, "edits": edits}
        for start in (NEXT if starts is None else [starts])
        for cost, edits, after, _ in derive(steps, start, INSERTS)
    ]
    return faults | {
        "conv_id": rows[0][0], "piece": number, "roles": roles, "texts": [r[3] for r in rows], "rules": rules,
        "illegal": sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False)),
        "first_role": roles[0][:1], "last_role": roles[-1][:1], "first_turn": rows[0][1], "last_turn": rows[-1][1],
        "low": min(turns, default=None), "turns": len(set(turns)),
    }


def _pieces(schema: pa.Schema) -> Callable:
    """A function for Arrow batches of sorted rows that cuts conversations into pieces."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for at, (_, conversation) in enumerate(groupby(rows, key=lambda r: r[0])):
            previous, held, size = None, [], 0
            # The first conversation of a task may have begun in the task before.
            start = None if at == 0 else ""
            for row in conversation:
                if len(held) == PIECE_ROWS or size > 1_000_000:
                    yield pa.RecordBatch.from_pylist([_describe(number, held, previous, start)], schema)
                    number, previous, held, size, start = number + 1, held[-1], [], 0, None
                held.append(row)
                size += len(row[3])
            yield pa.RecordBatch.from_pylist([_describe(number, held, previous, start)], schema)
            number += 1

    return cut


def _joined(pieces: list[dict]) -> dict:
    """Faults and lightest repair of a whole conversation."""
    pieces.sort(key=lambda p: p["piece"])
    steps = [[tuple(r.values()) for r in p["rules"]] for p in pieces]
    cost, audit, _, parts = next(found for found in derive(steps, "") if found[2] in ("", "a"))
    report = {c: sum(p[c] for p in pieces) for c in ("blank", "duplicate", "truncated", "illegal", "turns")}
    for a, b in zip(pieces, pieces[1:], strict=False):
        report["illegal"] += a["last_role"] + b["first_role"] not in ("su", "ua", "au")
        report["turns"] -= a["last_turn"] is not None and a["last_turn"] == b["first_turn"]
    low, high = min((p["low"] for p in pieces if p["low"] is not None), default=None), pieces[-1]["last_turn"]
    report["gaps"] = 0 if low is None else high - low + 1 - report.pop("turns")
    before, repairs = "", []
    for piece, rules, edits in zip(pieces, steps, parts, strict=True):
        repairs.append({"piece": piece["piece"], "before": before, "edits": edits})
        before = next(after for b, after, _, letters in rules if b == before and letters == edits)
    return report | {"cost": cost, "audit": audit, "repairs": repairs}


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Report and repaired turns of ``turns(conv_id, turn, role, text)``.

    The report has one row per conversation: ``gaps`` in its turn numbers, rows that are ``blank``, ``duplicate`` (role and text came
    before) or ``truncated`` (no full stop, exclamation or question mark at the end), each row counted once in this order, ``illegal`` changes of speaker, and the
    ``cost`` and ``audit`` of the repair. The audit has one letter per edit: K keeps a row, R gives it to the other speaker, D deletes it, I inserts
    an empty turn. Among the cheapest repairs it is the first in the order of letters.

    The repaired turns are ``(conv_id, piece, place, role, text)``, in the order of ``piece`` and ``place``.

    Rows are taken in the order of turn, role and text, a null turn first. Null roles and texts count as one blank, null ids
    as one conversation.
    """
    id_type = turns.schema["conv_id"].dataType
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text)
    rows = rows.withColumn("key", F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    rows = rows.withColumn("when", F.struct(F.col("turn").isNotNull().alias("known"), "turn"))
    repeated = rows.groupBy(F.col("conv_id").alias("same_id"), F.col("key").alias("same_key")).agg(F.min("when").alias("first"), F.count("*").alias("n")).filter("n > 1")
    rows = rows.join(repeated, F.col("conv_id").eqNullSafe(F.col("same_id")) & (F.col("key") == F.col("same_key")), "left")
    rows = rows.select("conv_id", "turn", "role", "text", F.coalesce(F.col("when") > F.col("first"), F.lit(False)).alias("again"))
    # Equal rows stay together, and the sampled bounds of the ranges stay short.
    ranges = rows.repartitionByRange("conv_id", "turn", F.substring("role", 1, 64), F.substring("text", 1, 64))
    ordered = ranges.sortWithinPartitions("conv_id", "turn", "role", "text")
    with_id = [T.StructField("conv_id", id_type)]
    schema = T.StructType(with_id + T.StructType.fromDDL(PIECES).fields)
    pieces = store(ordered.mapInArrow(_pieces(to_arrow_schema(schema)), schema), "pieces")

    found = T.StructType(with_id + T.StructType.fromDDL(REPORT).fields)
    found_arrow = to_arrow_schema(found)

    def join(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pylist([{"conv_id": r["conv_id"]} | _joined(r["pieces"]) for r in batch.to_pylist()], found_arrow)

    narrow = F.struct(*[c for c in pieces.columns if c not in ("conv_id", "roles", "texts")])
    report = store(pieces.groupBy("conv_id").agg(F.collect_list(narrow).alias("pieces")).mapInArrow(join, found), "repairs")

    repaired = T.StructType(with_id + T.StructType.fromDDL("piece long, place int, role string, text string").fields)
    repaired_arrow = to_arrow_schema(repaired)

    def rewrite(batches):
        for batch in batches:
            for r in batch.to_pylist():
                turns = apply_edits(r["before"], r["edits"], r["roles"], r["texts"])
                named = [{"conv_id": r["conv_id"], "piece": r["piece"], "place": k, "role": a, "text": b} for k, (a, b) in enumerate(turns)]
                yield pa.RecordBatch.from_pylist(named, repaired_arrow)

    repairs = report.select(F.inline("repairs"))
    edited = pieces.select("conv_id", "piece", "roles", "texts").join(repairs, "piece").mapInArrow(rewrite, repaired)
    return report.drop("repairs"), edited


def transcript_hashes(turns: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of each conversation's ``role:text`` lines, for turns as ``repair_conversations`` returns them.

    Tasks hash the sorted turns as they pass, so no conversation is held in memory.
    """
    schema = T.StructType([turns.schema["conv_id"], T.StructField("sha256", T.StringType())])
    arrow = to_arrow_schema(schema)

    def digest(batches):
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for conv_id, lines in groupby(rows, key=lambda r: r[0]):
            sha = hashlib.sha256()
            for k, (_, role, text) in enumerate(lines):
                sha.update(f"{chr(10) if k else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "sha256": sha.hexdigest()}], arrow)

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "piece", "place")
    return ordered.select("conv_id", "role", "text").mapInArrow(digest, schema)
