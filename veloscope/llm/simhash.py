"""Near-duplicate texts by SimHash fingerprints, linked through an index of their bytes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veloscope.llm.components import connected_components, local_forest
from veloscope.llm.sampling import document_key
from veloscope.session import Scratch

FINGERPRINT_BYTES = 8
#: Most fingerprints of an index entry that are compared in one group; larger entries are cut
#: into blocks, and every pair of blocks is compared.
BLOCK = 2048


def fingerprint(text: bytes | None, shingle_words: int) -> bytes:
    """The eight bytes of the text's SimHash, most significant first.

    A bit is set if over half of the XXH64 hashes (seed 42) of the word shingles have it, repeats
    included. A text with fewer words is one shingle; a text without words has fingerprint zero.
    """
    from xxhash import xxh64_digest

    words = (text or b"").lower().split()
    if not words:
        return bytes(FINGERPRINT_BYTES)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words))
    count, total = len(words) - span + 1, np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        to = min(count, at + (1 << 16))
        hashes = b"".join([
            xxh64_digest(joined[s:e], 42)
            for s, e in zip(starts[at:to].tolist(), ends[at + span - 1:to + span - 1].tolist())
        ])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, FINGERPRINT_BYTES), axis=1)
        total += bits.sum(axis=0, dtype=np.int64)
    return np.packbits(total * 2 > count).tobytes()


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint) with the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = b"".join([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)])
            values = np.frombuffer(found, ">i8").astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)],
                                             ["doc_id", "fingerprint"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, fingerprint long")


def index_positions(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions under which fingerprints are indexed.

    Two fingerprints with at most ``max_bits`` different bits share at least ``8 - max_bits``
    bytes at their positions. The sets are chosen so that any so many positions contain at least
    one set whole; a pair in reach therefore meets under some set. Sets of three positions keep
    index entries short: with at least four shared bytes, twenty of them are enough (all sets
    within one of three groups of positions, and those with two in a group and one in the next).
    """
    shared = FINGERPRINT_BYTES - max_bits
    if shared < 1:
        raise ValueError("max_bits must be at most 7")
    if shared < 4:
        return list(combinations(range(FINGERPRINT_BYTES), shared))
    positions = range(FINGERPRINT_BYTES - (shared - 4))
    group = {p: p * 3 // len(positions) for p in positions}

    def needed(chosen: tuple[int, ...]) -> bool:
        groups = [group[p] for p in chosen]
        return any(groups.count(g) == 3 or groups.count(g) == 2 and (g + 1) % 3 in groups
                   for g in set(groups))

    return [c for c in combinations(positions, 3) if needed(c)]


def _entry_key(order: int, positions: tuple[int, ...]) -> Column:
    key = F.lit(order).cast("long")
    for p in positions:
        byte = F.shiftrightunsigned("fingerprint", 8 * p).bitwiseAND(F.lit(255))
        key = F.shiftleft(key, 8).bitwiseOR(byte)
    return key


def near_links(nodes: DataFrame, max_bits: int, scratch: Scratch) -> DataFrame:
    """Links (a, b) that connect all nodes within ``max_bits`` of each other.

    ``nodes`` holds distinct fingerprints with one ``node`` id each. Pairs that meet in the index
    are kept if they share the guaranteed number of bytes, then verified by their bit distance.
    Only a spanning forest of each compared group is returned, never all its pairs.
    Entries are many times the size of the nodes they come from, by which Spark would judge them
    small enough to broadcast, so both sides of their join are always shuffled.
    """
    keys = F.array(*[_entry_key(i, p) for i, p in enumerate(index_positions(max_bits))])
    entries = nodes.select("node", "fingerprint", F.explode(keys).alias("entry"))
    shared = entries.groupBy("entry").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK)
    met = (
        entries.join(shared.hint("merge"), "entry")
        .withColumn("blocks", blocks)
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .groupBy("entry", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list(F.struct("node", "fingerprint")).alias("members"))
        .where(F.size("members") > 1)
    )
    return met.select("members").mapInArrow(_compare(max_bits), "a long, b long")


def _compare(max_bits: int):
    shared_bytes = FINGERPRINT_BYTES - max_bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            sizes = np.diff(members.offsets.to_numpy())
            flat = members.flatten()
            node = flat.field("node").to_numpy(zero_copy_only=False)
            prints = flat.field("fingerprint").to_numpy(zero_copy_only=False).astype(np.uint64)
            # rows left of each row in its own group
            rest = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(node)) - 1
            at, lag, left, right = np.arange(len(node)), 1, [], []
            while len(at := at[rest[at] >= lag]):
                differs = prints[at] ^ prints[at + lag]
                equal = (differs.view(np.uint8).reshape(-1, FINGERPRINT_BYTES) == 0).sum(axis=1)
                near = at[(equal >= shared_bytes) & (np.bitwise_count(differs) <= max_bits)]
                left.append(near)
                right.append(near + lag)
                lag += 1
            if left and len(a := np.concatenate(left)):
                root = local_forest(a, np.concatenate(right), len(node))
                tied = np.flatnonzero(root != np.arange(len(node)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[tied]), pa.array(node[root[tied]])], ["a", "b"])

    return run


def simhash_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest doc_id reachable over links, the document's own included.
    Equal fingerprints are collapsed to one node first, so copies are never paired. Null and
    empty texts share fingerprint zero and are linked like any others. Rows with a null doc_id
    are ignored; a row repeated in ``docs`` is repeated in the result. No documents give no rows.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.save(fingerprints(docs.where("doc_id is not null"), shingle_words))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    groups = connected_components(near_links(nodes, max_bits, scratch), scratch)
    by_print = nodes.join(groups.hint("merge"), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(by_print.hint("merge"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest doc_id stays.

    Rows with the same doc_id count as one document and stay or go together. Rows without a doc_id
    are documents of their own: one stays if nothing with a doc_id is like it.
    """
    unnamed = docs.where("doc_id is null").dropDuplicates(["text"])
    rows = docs.where("doc_id is not null").unionByName(unnamed)
    key = document_key(rows)
    groups = simhash_groups(rows.select(key.alias("doc_id"), "text"), shingle_words, max_bits)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("first_of_group"))
    return rows.join(first, key == first["first_of_group"], "left_semi").select(*docs.columns)
