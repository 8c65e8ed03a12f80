"""Conversation repair against a search through all edits, on small made-up conversations."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import numpy as np

from veloscope.llm import conversation_repair as repair
from veloscope.llm.conversation_repair import audit_conversations, cheapest_edits, repair_conversations, repair_report

TURNS = "conv_id long, turn long, role string, text string, cost int, audit string"


def _follows(roles):
    return re.fullmatch(r"(s?(ua)*)?", roles) and roles != "s"


def _open(roles):
    """Whether a repaired conversation can begin with these roles."""
    return re.fullmatch(r"s?(ua)*u?", roles)


def _search(turns):
    """The cheapest and then alphabetically first edits of (initial, must go, cut off) turns."""
    queue = [(0, "", 0, "")]
    seen = set()
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        state = (at, roles[:1] == "s", roles[-1:])
        if at == len(turns) and _follows(roles):
            return cost, audit
        if state in seen:
            continue
        seen.add(state)
        for role in "ua":
            if _open(roles + role):
                heapq.heappush(queue, (cost + 3, audit + "I", at, roles + role))
        if at < len(turns):
            initial, must_go, cut_off = turns[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, roles))
            if not must_go:
                for edit, price, role in (("K", 0, initial), ("R", 3, "u"), ("R", 3, "a")):
                    if _open(roles + role):
                        heapq.heappush(queue, (cost + price + 3 * cut_off, audit + edit, at + 1, roles + role))


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(1)
    conversations = [[(rng.choice("suuaaax"), rng.random() < 0.2, rng.random() < 0.3) for _ in range(rng.randint(0, 9))]
                     for _ in range(600)]
    flat = [turn for turns in conversations for turn in turns]
    cost, audits = cheapest_edits(
        np.array(["suax".index(r) for r, *_ in flat]), np.array([g for _, g, _ in flat]),
        np.array([c for *_, c in flat]), np.cumsum([len(turns) for turns in conversations]))
    assert list(zip(cost.tolist(), audits)) == [_search(turns) for turns in conversations]


def _expected(turns):
    turns = sorted((((t is not None, t or 0), r or " ", " " if x is None else x) for t, r, x in turns))
    faults, seen = [], set()
    for _, role, text in turns:
        content = text.rstrip(repair.SPACE)
        faults.append("blank" if not content else "duplicate" if (role, text) in seen else
                      "truncated" if content[-1] not in ".!?" else "")
        seen.add((role, text))
    cost, audit = _search([(r[0], f in ("blank", "duplicate"), f == "truncated") for (_, r, _), f in zip(turns, faults)])
    repaired, left = [], list(turns)
    for edit in audit:
        due = "assistant" if repaired and repaired[-1][0][0] == "u" else "user"
        _, role, text = left.pop(0) if edit != "I" else (None, due, "")
        if edit != "D":
            repaired.append((due if edit == "R" else role, text))
    numbers = [t for (known, t), *_ in turns if known]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in repaired).encode()).hexdigest()
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, digest), repaired


def _conversations():
    rng = random.Random(2)
    texts = ["Hello there.", "Why?", "cut of", "", " \n", None, "Fine!\n", "…", "x. "]
    roles = ["system", "user", "user", "assistant", "assistant", "tool", None, "User"]
    rows = []
    for conv in [None, *range(60)]:
        for turn in range(rng.randint(1, 9)):
            row = (conv, rng.choice([turn, turn + 3, None, turn]), rng.choice(roles), rng.choice(texts), 1, "x")
            rows += [row] * rng.choice([1, 1, 1, 3])
    long = [(99, i, ["user", "assistant"][i % 2], f"{i}.", 1, "x") for i in range(3000) if i % 100]
    return rows + long + [(98, 0, "user", "word " * 100_000 + ".", 1, "x")]


def test_reports_and_repaired_turns(spark, monkeypatch):
    rows = _conversations()
    turns = spark.createDataFrame(rows, TURNS).repartition(4)
    by_conv: dict = {}
    for conv, turn, role, text, *_ in rows:
        by_conv.setdefault(conv, []).append((turn, role, text))
    expected = {conv: _expected(found) for conv, found in by_conv.items()}
    found = repair_report(turns).collect()
    assert len(found) == len(expected)
    assert {r.conv_id: tuple(r)[1:] for r in found} == {conv: report for conv, (report, _) in expected.items()}
    repaired: dict = {conv: [] for conv in expected}
    for r in sorted(repair_conversations(turns).collect(), key=lambda r: r.position):
        repaired[r.conv_id].append((r.role, r.text))
    assert repaired == {conv: kept for conv, (_, kept) in expected.items()}


def test_conversations_are_the_same_in_smaller_parts(monkeypatch):
    """A task reads the turns in stretches that may cut a conversation."""
    import pyarrow as pa

    def batches():
        for start in range(0, 90, 7):
            yield pa.RecordBatch.from_pydict({"conv_id": [None if i < 5 else i // 20 for i in range(start, start + 7)]})

    whole = [ends.tolist() for _, ends in repair._whole_conversations(batches())]
    monkeypatch.setattr(repair, "TURNS_AT_ONCE", 10)
    parts = [table.column(0).to_pylist() for table, _ in repair._whole_conversations(batches())]
    assert whole == [[5, 20, 40, 60, 80, 91]] and len(parts) > 3
    assert all(a[-1] != b[0] for a, b in zip(parts, parts[1:])) and sum(map(len, parts)) == 91


def test_conversations_without_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert audit_conversations(none).collect() == [] == repair_conversations(none).collect()
    [row] = repair_report(none, spark.createDataFrame([(7,), (7,)], "conv_id long")).collect()
    assert tuple(row) == (7, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
