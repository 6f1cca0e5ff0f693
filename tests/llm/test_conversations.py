"""Conversation repair against an exhaustive search over all edits."""

import hashlib
import random
import re

import pytest

from recordflow.llm import conversations as module
from recordflow.llm.conversations import repair_conversations, transcript_hashes

COLUMNS = "conv_id long, turn long, role string, text string"


def cheapest(rows):
    """Lightest ``(cost, audit, repaired turns)``, by trying every edit at every place."""
    best = [(4 * len(rows) + 1, "", [])]

    def search(k, cost, audit, out):
        if cost > best[0][0]:
            return
        if k == len(rows):
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in out)):
                best[0] = min(best[0], (cost, audit, out))
        else:
            role, text, fault = rows[k]
            search(k + 1, cost + 4, audit + "D", out)
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                search(k + 1, cost + more, audit + "K", [*out, (role, text)])
                for other in ("user", "assistant"):
                    search(k + 1, cost + more + 3, audit + "R", [*out, (other, text)])
        for other in ("user", "assistant"):
            search(k, cost + 3, audit + "I", [*out, (other, "")])

    search(0, 0, "", [])
    return best[0]


def expected(rows):
    rows = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, marked, counts = set(), [], dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, role, text in rows:
        characters = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not characters else "duplicate" if (role, text) in seen else "truncated" if characters[-1] not in ".!?" else ""
        seen.add((role, text))
        marked.append((role, text, fault))
        if fault:
            counts[fault] += 1
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    cost, audit, out = cheapest(marked)
    return gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


def repaired(turns):
    report, rows = repair_conversations(turns)
    hashes = {r.conv_id: r.sha256 for r in transcript_hashes(rows).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    return {r.conv_id: (*r[1:], hashes.get(r.conv_id, empty)) for r in report.collect()}


@pytest.mark.parametrize("piece_rows", [256, 2])
def test_equals_an_exhaustive_search(spark, monkeypatch, piece_rows):
    monkeypatch.setattr(module, "PIECE_ROWS", piece_rows)
    random.seed(3)
    # Made up for the test: random speakers, texts and turn numbers, with nulls, ties and repeated rows.
    roles, texts = ["user", "assistant", "user", "assistant", "system", None, "", "tool"], ["Yes.", "No!", "Why", " \n", None, "", "é?\t", "Good day. "]
    turns = {i: [(random.choice([None, *range(6)]), random.choice(roles), random.choice(texts)) for _ in range(random.randrange(1, 6))] for i in [None, *range(60)]}
    rows = [(i, *r, "x") for i, found in turns.items() for r in found]
    random.shuffle(rows)
    got = repaired(spark.createDataFrame(rows, f"{COLUMNS}, piece string").repartition(4))
    assert got == {i: expected(found) for i, found in turns.items()}


def test_a_long_conversation_is_repaired_over_many_tasks(spark):
    # Made up for the test: one turn in ten is missing.
    rows = [(7, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(6000) if t % 10 != 3]
    report, turns = repair_conversations(spark.createDataFrame(rows, COLUMNS))
    [found] = report.collect()
    assert (found.gaps, found.illegal, found.cost) == (600, 600, 1800) and found.audit.count("I") == 600
    out = turns.orderBy("piece", "place").collect()
    assert len({r.piece for r in out}) > 20
    assert [r.role for r in out] == ["user", "assistant"] * 3000
    assert [r.text for r in out] == [f"Turn {t}." if t % 10 != 3 else "" for t in range(6000)]


def test_no_rows(spark):
    report, turns = repair_conversations(spark.createDataFrame([], COLUMNS))
    assert report.collect() == [] and turns.collect() == [] and transcript_hashes(turns).collect() == []
