"""Cheapest repair of conversations whose turns are missing, doubled, cut off or in the wrong role.

A repaired conversation is empty, or an optional system turn and then pairs of a user and an assistant
turn. Every turn is kept (K, costs 0), gets the role that is due (R, 3) or is deleted (D, 4), and empty
turns can be inserted anywhere (I, 3). Blank and repeated turns must go; a cut-off turn that stays
costs 3 more. The letters of the edits in order are the conversation's audit; of several cheapest
audits the first in alphabetical order counts.

A pass from the last turn to the first finds the cost that remains at every turn and role due. The
edits that keep to it form a graph, in which each place has one edit per letter at most. Places are
ranked by the first 1, 2, 4, 8, ... letters that follow them, and pointers over as many edits are
doubled along. In the end equal ranks tell equal audits, and each different one is read off once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veloscope.session import Scratch

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3
#: Turns whose conversations are repaired in one go; a longer conversation is taken alone.
TURNS_AT_ONCE = 100_000

SPACE = " \t\n\x0b\f\r"
_NEVER = 1 << 40
# What a conversation can have come to: nothing, a system turn, a user turn, an assistant turn. A user
# turn is due after all but a user turn; a turn is kept where its role leads on, by its first letter.
_DUE = np.array([2, 2, 3, 2])
_KEPT = np.array([[1, 4, 4, 4], [2, 2, 4, 2], [4, 4, 3, 4], [4, 4, 4, 4]])  # s, u, a, others; 4: not possible
_LETTERS = np.frombuffer(b"\0DIKR", np.uint8)

_FACTS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def cheapest_edits(role: np.ndarray, must_go: np.ndarray, cut_off: np.ndarray,
                   ends: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """Cost and audit of every conversation.

    The first three arrays describe all turns, one conversation after the other: the role (0 system, 1
    user, 2 assistant, 3 other), whether it must be deleted, and whether it is cut off. ``ends`` holds
    the place after each conversation's last turn.
    """
    lengths = np.diff(ends, prepend=0)
    last = ends + np.arange(len(ends))  # every conversation has one place more than turns
    cost = np.empty((len(role) + len(ends), 4), np.int64)
    cost[last] = [0, 2 * INSERT, INSERT, 0]
    turn_place = np.arange(len(role)) + np.repeat(np.arange(len(ends)), lengths)
    longest_first = np.argsort(-lengths, kind="stable")
    waiting = np.sort(lengths)
    for back in range(1, int(lengths.max(initial=0)) + 1):
        group = longest_first[:len(waiting) - np.searchsorted(waiting, back)]
        turns = ends[group] - back
        best = np.min(_turn_costs(cost[last[group] - back + 1], role[turns], must_go[turns], cut_off[turns]), axis=0)
        for _ in range(3):
            best = np.minimum(best, INSERT + best[:, _DUE])
        cost[last[group] - back] = best

    # The first letter of a cheapest edit at every place, and where it leads; the end leads to itself.
    place = np.arange(len(cost))[:, None] * 4
    letter = np.zeros(cost.shape, np.uint8)
    target = place + np.arange(4)
    delete, keep, rerole = _turn_costs(cost[turn_place + 1], role, must_go, cut_off)
    following = place[turn_place] + 4
    inserted = cost == INSERT + cost[:, _DUE]
    for code, found, rows, leads in (
            (4, rerole == cost[turn_place], turn_place, following + _DUE),
            (3, keep == cost[turn_place], turn_place, following + _KEPT[role]),
            (2, inserted, slice(None), place + _DUE),
            (1, delete == cost[turn_place], turn_place, following + np.arange(4))):
        letter[rows] = np.where(found, code, letter[rows])
        target[rows] = np.where(found, leads, target[rows])
    starts = (last - lengths) * 4
    return cost[last - lengths, 0], _least_audits(letter.reshape(-1), target.reshape(-1), starts)


def _turn_costs(after: np.ndarray, role: np.ndarray, must_go: np.ndarray, cut_off: np.ndarray) -> tuple:
    """What remains if a turn is deleted, kept or given the due role, by what came before it."""
    stays = np.where(must_go, _NEVER, np.where(cut_off, CUT_OFF, 0))[:, None]
    possible = np.hstack([after, np.full((len(after), 1), _NEVER)])
    return (DELETE + after, KEEP + stays + np.take_along_axis(possible, _KEPT[role], axis=1),
            REROLE + stays + after[:, _DUE])


def _least_audits(letter: np.ndarray, target: np.ndarray, starts: np.ndarray) -> list[str]:
    """The letters met from every start to its end, read once for all starts with equal ones."""
    rank, pointers = letter.astype(np.int64), [target]
    while letter[pointers[-1][starts]].any():
        pointer = pointers[-1]
        rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)[1]
        pointers.append(pointer[pointer])
    _, first, audit_of = np.unique(rank[starts], return_index=True, return_inverse=True)
    audits = [""] * len(first)
    left, path = np.arange(len(first)), starts[first][:, None]
    for pointer in pointers:
        done = letter[pointer[path[:, 0]]] == 0
        for i, row in zip(left[done], _LETTERS[letter[path[done]]]):
            audits[i] = row.tobytes().rstrip(b"\0").decode()
        left, path = left[~done], path[~done]
        path = np.hstack([path, pointer[path]])
    return [audits[i] for i in audit_of]


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole conversations and the place after each one's last turn."""
    held: list[pa.RecordBatch] = []
    size, enough = 0, TURNS_AT_ONCE
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= enough:
            table, ends = _with_ends(held)
            whole = int(ends[-2]) if len(ends) > 1 else 0
            if whole:
                yield table.slice(0, whole), ends[:-1]
            held, size = table.slice(whole).to_batches(), size - whole
            enough = max(TURNS_AT_ONCE, 2 * size)
    if size:
        yield _with_ends(held)


def _with_ends(held: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(held).combine_chunks()
    runs = pc.run_end_encode(table.column("conv_id").combine_chunks())
    return table, runs.run_ends.to_numpy().astype(np.int64)


def _repeats(conversation: np.ndarray, *digests: np.ndarray) -> np.ndarray:
    """Whether an earlier turn of the conversation has the same digests."""
    order = np.lexsort([*reversed(digests), conversation])
    equal = np.ones(max(len(order) - 1, 0), bool)
    for column in (conversation, *digests):
        equal &= column[order][1:] == column[order][:-1]
    repeated = np.zeros(len(order), bool)
    repeated[order[1:]] = equal
    return repeated


def _audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, ends in _whole_conversations(batches):
        column = {name: table.column(name).to_numpy() for name in ("role", "blank", "cut_off", "one", "two")}
        starts = np.concatenate([[0], ends[:-1]])
        conversation = np.repeat(np.arange(len(ends)), ends - starts)
        blank = column["blank"]
        duplicate = ~blank & _repeats(conversation, column["one"], column["two"])
        truncated = ~blank & ~duplicate & column["cut_off"]
        role = column["role"]
        apart = np.zeros(len(role), bool)  # from the turn before, in roles that do not follow each other
        follows = ((role[:-1] == 0) & (role[1:] == 1)) | (role[:-1] + role[1:] == 3) & (role[:-1] % 3 > 0)
        apart[1:] = ~follows
        apart[starts] = False
        cost, audits = cheapest_edits(role, blank | duplicate, truncated, ends)
        sums = [np.add.reduceat(flag.astype(np.int64), starts) for flag in (blank, duplicate, truncated, apart)]
        yield pa.RecordBatch.from_arrays(
            [table.column("conv_id").combine_chunks().take(pa.array(starts)), _gaps(table.column("turn"), starts, ends),
             *map(pa.array, sums), pa.array(cost), pa.array(audits, pa.string())],
            [field.split()[0] for field in _FACTS.split(", ")])


def _gaps(turn: pa.ChunkedArray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Turn numbers missing between the first and the last one of each conversation; nulls come first."""
    known = turn.is_valid().to_numpy()
    number = turn.fill_null(0).to_numpy()
    new = known.copy()
    new[1:] &= ~known[:-1] | (number[1:] != number[:-1])
    new[starts] = known[starts]
    nulls = np.add.reduceat((~known).astype(np.int64), starts)
    lowest = number[np.minimum(starts + nulls, ends - 1)]
    span = number[ends - 1] - lowest + 1 - np.add.reduceat(new.astype(np.int64), starts)
    return pa.array(np.where(nulls < ends - starts, span, 0))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, role, text, edit) of every repaired turn, and (conv_id, None, None, None) after each conversation."""
    conv, audit, at, due = None, None, 0, "user"

    def inserted():
        nonlocal at, due
        while audit[at:at + 1] == "I":
            role, at = due, at + 1
            due = "user" if role == "assistant" else "assistant"
            yield conv, role, "", "I"

    for batch in batches:
        for next_conv, next_audit, role, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if next_audit is not None:
                if audit is not None:
                    yield from inserted()
                    yield conv, None, None, None
                conv, audit, at, due = next_conv, next_audit, 0, "user"
                continue
            yield from inserted()
            edit, at = audit[at], at + 1
            if edit != "D":
                role = due if edit == "R" else role
                due = "assistant" if role[:1] == "u" else "user"
                yield conv, role, text, edit
    if audit is not None:
        yield from inserted()
        yield conv, None, None, None


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    convs, digests = [], []
    digest, first = hashlib.sha256(), True
    for conv, role, text, _ in _edited(batches):
        if role is not None:
            digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
            first = False
            continue
        convs.append(conv)
        digests.append(digest.hexdigest())
        digest, first = hashlib.sha256(), True
        if len(convs) >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(convs, pa.int64()), pa.array(digests)], ["conv_id", "repaired_sha256"])
            convs, digests = [], []
    if convs:
        yield pa.RecordBatch.from_arrays([pa.array(convs, pa.int64()), pa.array(digests)], ["conv_id", "repaired_sha256"])


def _turn_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    position = size = 0
    names = ["conv_id", "position", "role", "text", "edit"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]

    def filled():
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for conv, role, text, edit in _edited(batches):
        if role is None:
            position = 0
            continue
        position += 1
        rows.append((conv, position, role, text, edit))
        size += len(text)
        if len(rows) >= 10_000 or size > 8_000_000:
            yield filled()
            rows, size = [], 0
    if rows:
        yield filled()


def _prepared(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))


def _in_order(turns: DataFrame, *first: Column) -> DataFrame:
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "text")


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cost and audit of every conversation.

    Returns conv_id, gaps (missing turn numbers), blank, duplicate and truncated (turns by their first
    fault), illegal (neighbours whose roles do not follow each other), cost and audit. ``turns`` has
    conv_id, turn, role and text; further columns are ignored. Turns come by number, those without one
    first, and equal numbers by role and text. A null role or text counts as a space, and turns without
    a conv_id form one conversation. No turns give no rows.

    A conversation's audit is one value, so one task reads its turns, but without their texts.
    """
    content = F.rtrim("text", F.lit(SPACE))
    light = _in_order(_prepared(turns)).select(
        "conv_id", "turn", F.coalesce(F.try_element_at(
            F.create_map(*[F.lit(v) for pair in zip("sua", range(3)) for v in pair]), F.substring("role", 1, 1)),
            F.lit(3)).alias("role"),
        (content == "").alias("blank"), (~F.substring(content, -1, 1).isin(".", "!", "?")).alias("cut_off"),
        F.xxhash64("role", "text").alias("one"), F.xxhash64("text", "role", F.lit(1)).alias("two"))
    return light.mapInArrow(_audit_batches, _FACTS)


def _with_audits(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, audit, role, text): each conversation's audit and then its turns, in order."""
    both = _prepared(turns).withColumn("audit", F.lit(None).cast("string")).unionByName(
        audits.select("conv_id", "audit"), allowMissingColumns=True)
    return _in_order(both, F.col("audit").isNull()).select("conv_id", "audit", "role", "text")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, position, role, text, edit): the turns of the repaired conversations, from position 1.

    See :func:`audit_conversations` for what ``turns`` may hold. Conversations that lose all their turns
    have no rows.
    """
    return _with_audits(turns, audit_conversations(turns)).mapInArrow(
        _turn_batches, "conv_id long, position long, role string, text string, edit string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The columns of :func:`audit_conversations` and ``repaired_sha256``, per conversation.

    The digest is that of all repaired turns as ``role:text`` in lines. It is taken while the turns go
    by, so that no conversation is held whole. ``conversations`` (conv_id) names those to report, also
    such as have no turns: their counts are 0, their audit is empty.
    """
    audits = Scratch(turns.sparkSession, "conversation-audits").save(audit_conversations(turns))
    digests = _with_audits(turns, audits).mapInArrow(_digest_batches, "conv_id long, repaired_sha256 string")
    report = audits.join(digests.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")
    if conversations is None:
        return report
    named = conversations.select(F.col("conv_id").alias("id")).distinct()
    nothing = {name: F.lit(0).cast("long") for name in report.columns[1:-2]} | {
        "audit": F.lit(""), "repaired_sha256": F.lit(hashlib.sha256().hexdigest())}
    return named.join(report, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *[F.coalesce(F.col(name), value).alias(name) for name, value in nothing.items()])
