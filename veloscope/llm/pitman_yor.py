"""Language-model scores of texts from a hierarchical Pitman-Yor model of the corpus.

Every word is a restaurant for the words that follow it, and all restaurants share one parent. The tokens are
shuffled once, into buckets of contexts that hold all customers of their restaurants. Between the sweeps of the
sampler, buckets and the parent's parts only tell each other how many tables their words have.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veloscope.session import Scratch

#: The number of the token at the end of every text, which is also the context of a first word.
END = 0
#: Independent seatings whose predictions are averaged, sweeps of each, and sweeps left out.
CHAINS = 4
SWEEPS = 12
BURN_IN = 4
DISCOUNT, STRENGTH = 0.5, 10.0
#: Bytes of text whose words are numbered at a time; a longer text is taken alone.
CHUNK_BYTES = 1_000_000
#: Tokens packed together before the shuffle, and those that a bucket of contexts is made for.
BLOCK_TOKENS = 1_500_000
BUCKET_TOKENS = 2_000_000
LEAST_BUCKETS = 24
#: A context with this share of all tokens is split by word over all buckets.
HOT_SHARE = 1e-3

_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
_CODES = np.random.default_rng(1).integers(1, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
#: Turns the number of a split context into that of its total, which the parent's parts add up like a word.
_TOTAL = np.uint64(0x5851F42D4C957F2D)
_MESSAGE = "target long, source long, kind string, payload binary, sums array<double>"


def number_tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """(row, word) of every token: the words of each text, A-Z in lower case, and its end.

    A word's number is a 64-bit polynomial hash of its bytes, so tasks agree on it without a shared
    vocabulary. Sums over the whole chunk give all hashes at once.
    """
    data = np.frombuffer((b"\n".join(t or b"" for t in texts) + b"\n").lower(), np.uint8)
    edge = np.diff(_SPACE[data].astype(np.int8), prepend=1)
    start, end = np.flatnonzero(edge < 0), np.flatnonzero(edge > 0)
    power = np.cumprod(np.full(len(data), _BASE, np.uint64))
    total = np.concatenate(([np.uint64(0)], np.cumsum(_CODES[data] * power)))
    inverse = np.cumprod(np.full(len(data), pow(_BASE, -1, 2**64), np.uint64))
    row = np.searchsorted(np.cumsum([len(t or b"") + 1 for t in texts]), start, side="right")
    word = np.full(len(start) + len(texts), END, np.uint64)
    word[np.arange(len(start)) + row] = (total[end] - total[start]) * inverse[start]
    return np.repeat(np.arange(len(texts)), np.bincount(row, minlength=len(texts)) + 1), word


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """(documents, row, word) of about BLOCK_TOKENS tokens at a time; the text is the last column."""
    docs, rows, words, size = [], [], [], 0
    for batch in batches:
        texts = batch.column(batch.num_columns - 1).to_pylist()
        chunks = np.cumsum([len(t or b"") for t in texts]) // CHUNK_BYTES
        cuts = [*(np.flatnonzero(np.diff(chunks)) + 1).tolist(), len(texts)]
        for first, last in zip([0, *cuts], cuts):
            if first == last:
                continue
            row, word = number_tokens(texts[first:last])
            rows.append(row + sum(d.num_rows for d in docs))
            words.append(word)
            docs.append(batch.slice(first, last - first).select(range(batch.num_columns - 1)))
            size += len(word)
            if size >= BLOCK_TOKENS:
                block = [pa.Table.from_batches(docs), np.concatenate(rows), np.concatenate(words)]
                docs, rows, words, size = [], [], [], 0
                yield block.pop(0), block.pop(0), block.pop(0)
    if docs:
        yield pa.Table.from_batches(docs), np.concatenate(rows), np.concatenate(words)


def _pack(**arrays: np.ndarray) -> bytes:
    """Arrays as compressed bytes: counts and positions in the smallest type that holds them, each byte of them apart."""
    planes = {}
    for name, a in arrays.items():
        if a.dtype.kind in "iu" and a.min(initial=0) >= 0:
            a = a.astype(np.min_scalar_type(a.max(initial=0)))
        split = np.ascontiguousarray(a).reshape(-1).view(np.uint8).reshape(-1, a.itemsize).T
        planes[name] = a.dtype.str, a.shape, split.tobytes()
    raw = pickle.dumps(planes, protocol=5)
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def _unpack(packed: pa.Buffer) -> dict[str, np.ndarray]:
    size = int.from_bytes(packed[:8].to_pybytes(), "little")
    planes = pickle.loads(pa.decompress(packed[8:], size, codec="zstd"))
    return {name: np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T)
            .reshape(-1).view(kind).reshape(shape) for name, (kind, shape, data) in planes.items()}


def _steps(*columns: np.ndarray) -> np.ndarray:
    """Where sorted rows of ``columns`` begin to differ from the row before."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def hot_contexts(docs: DataFrame) -> tuple[int, np.ndarray]:
    """The number of tokens, and the words that make up HOT_SHARE of them or more.

    A word with that share has at least half of it in the blocks where its own share reaches half of it, so other
    blocks need not report it, and few rows are shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, word in _blocks(batches):
            least = len(word) * HOT_SHARE / 2
            cell = (word & np.uint64(0xFFFF)).astype(np.int64)
            found, n = np.unique(word[(np.bincount(cell) >= least)[cell]], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([None, *found[n >= least].view(np.int64).tolist()], pa.int64()),
                 pa.array([len(word), *n[n >= least].tolist()], pa.int64())], ["word", "n"])

    counts = docs.select(F.col("text").cast("binary")).mapInArrow(run, "word long, n long") \
        .groupBy("word").agg(F.sum("n").alias("n"))
    total = counts.where("word is null").first()
    total = total.n if total else 0
    hot = counts.where(F.col("word").isNotNull() & (F.col("n") >= total * HOT_SHARE / 2)).collect()
    return total, np.sort(np.array([r.word for r in hot], np.int64).view(np.uint64))


def _is_in(values: np.ndarray, few: np.ndarray) -> np.ndarray:
    """Which ``values`` are among the sorted ``few``."""
    if not len(few):
        return np.zeros(len(values), bool)
    return few[np.minimum(np.searchsorted(few, values), len(few) - 1)] == values


def _messages(rows: list[tuple]) -> pa.Table:
    """Rows (target, source, kind, payload, sums) as a table."""
    types = [pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.list_(pa.float64())]
    return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                    ["target", "source", "kind", "payload", "sums"])


def _pair_codes(word: np.ndarray, buckets: int, hot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different words, and for every token one number made of its bucket, its context and itself."""
    keys, dish = np.unique(word, return_inverse=True)
    house = np.concatenate(([0], dish[:-1]))  # END is the least key and ends every text
    code = keys[house]
    split = _is_in(keys, hot)[house]
    code[split] ^= word[split] * np.uint64(_BASE)
    code *= np.uint64(_BASE)
    code >>= np.uint64(32)
    code %= np.uint64(buckets)
    for part in (house, dish):
        code *= np.uint64(len(keys))
        code += part.view(np.uint64)
    return keys, code.view(np.int64)


def pack_tokens(docs: DataFrame, training: Column, buckets: int, hot: np.ndarray) -> DataFrame:
    """Messages to the buckets: for every block of texts, its different pairs and the texts that hold them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, (ids, row, word) in enumerate(_blocks(batches)):
            block = (TaskContext.get().partitionId() << 32) + number
            keys, code = _pair_codes(word, buckets, hot)
            del word
            order = np.argsort(code, kind="stable")
            code, row = code[order], row[order]
            del order
            entry = _steps(code, row)
            times, code, row = np.diff(entry, append=len(code)), code[entry], row[entry]
            pair = _steps(code)
            texts, code = np.diff(pair, append=len(code)), code[pair]
            bucket, house, dish = code // len(keys) ** 2, code // len(keys) % len(keys), code % len(keys)
            edges = np.searchsorted(bucket, np.arange(buckets + 1))
            ends = np.append(pair, len(row))[edges]
            learn = np.packbits(ids.column("learn").to_numpy())
            for b in range(buckets):
                mine, own = slice(edges[b], edges[b + 1]), slice(ends[b], ends[b + 1])
                first = _steps(house[mine])
                menu, item = np.unique(dish[mine], return_inverse=True)
                names = {}
                if b == block % buckets:  # one of the buckets takes the documents' ids along
                    known = ids.column("doc_id").combine_chunks()
                    names = {"ids": known.fill_null(0).to_numpy(), "unnamed": known.is_null().to_numpy(False)}
                elif edges[b] == edges[b + 1]:
                    continue
                payload = _pack(contexts=keys[house[mine][first]], width=np.diff(first, append=len(item)),
                                words=keys[menu], dish=item, texts=texts[mine], row=row[own], times=times[own],
                                learn=learn, **names)
                yield from _messages([(b, block, "block", payload, None)]).to_batches()

    return docs.select(F.col("doc_id").cast("long"), F.coalesce(training, F.lit(False)).alias("learn"),
                       F.col("text").cast("binary")).mapInArrow(run, _MESSAGE)


def _by_target(messages: DataFrame, answer: Callable[[int, list[tuple]], list[tuple]]) -> DataFrame:
    """The messages that every target sends after it has read its own, as (source, kind, content) in order."""
    def run(table: pa.Table) -> pa.Table:
        payload = table.column("payload")
        order = sorted(zip(table.column("kind").to_pylist(), table.column("source").to_pylist(), range(len(table))))
        return _messages(answer(table.column("target")[0].as_py(),
                                [(source, kind, _unpack(payload[i].as_buffer())) for kind, source, i in order]))

    return messages.groupBy("target").applyInArrow(run, _MESSAGE)


def _part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys * np.uint64(_BASE) >> np.uint64(40)) % np.uint64(parts)).astype(np.int64)


def _open_bucket(buckets: int, hot: np.ndarray) -> Callable:
    """Put the blocks of a bucket together: its restaurants, its tokens, and what it asks of the parent's parts.

    What a bucket asks for are its words and the totals of its split contexts. They are numbered by part, and in each
    part those that repeated pairs need come first, since only these take part in the sweeps.
    """
    def answer(bucket: int, rows: list[tuple]) -> list[tuple]:
        blocks = [(source, b) for source, _, b in rows]
        contexts, house = np.unique(np.concatenate([b["contexts"] for _, b in blocks]).astype(np.uint64), return_inverse=True)
        words, dish = np.unique(np.concatenate([b["words"] for _, b in blocks]).astype(np.uint64), return_inverse=True)
        codes, h, d = [], 0, 0
        for _, b in blocks:
            mine, menu = house[h:h + len(b["contexts"])], dish[d:d + len(b["words"])]
            h, d = h + len(mine), d + len(menu)
            codes.append(np.repeat(mine, b["width"]) * len(words) + menu[b.pop("dish")])
        pairs = np.unique(np.concatenate(codes))
        customers = np.zeros(len(pairs), np.int64)
        out = []
        for (block, b), code in zip(blocks, codes):
            at = np.searchsorted(pairs, code)
            learnt = np.unpackbits(b["learn"])[b["row"]] * b["times"].astype(np.int64)
            if len(at):
                customers[at] += np.add.reduceat(learnt, np.cumsum(b["texts"], dtype=np.int64) - b["texts"])
            out.append((bucket, block, "tokens", _pack(
                step=np.diff(at, prepend=0), **{k: b[k] for k in ("texts", "row", "times", "ids", "unnamed") if k in b}), None))
        house, dish = pairs // max(len(words), 1), pairs % max(len(words), 1)
        met, again = customers > 0, customers > 1

        def add(of: np.ndarray, what: np.ndarray, size: int) -> np.ndarray:
            return np.bincount(of, what, size).astype(np.int64)

        everyone, dishes = add(house, customers, len(contexts)), add(house, met, len(contexts))
        split = np.flatnonzero(_is_in(contexts, hot))
        keys = np.concatenate([words, contexts[split] ^ _TOTAL])
        live = np.concatenate([add(dish, again, len(words)) > 0, np.ones(len(split), bool)])
        count = np.concatenate([add(dish, customers, len(words)), everyone[split]])
        tables = np.concatenate([add(dish, met, len(words)), dishes[split]])
        part = _part_of(keys, buckets)
        order = np.lexsort((~live, part))
        number = np.empty(len(keys), np.int64)
        number[order] = np.arange(len(keys))
        edges = np.searchsorted(part[order], np.arange(buckets + 1))
        live_number = np.cumsum(live[order]) - 1
        live_edges = np.concatenate(([0], np.cumsum(live[order])))[edges]
        dish, total = number[dish], number[len(words):]
        out.append((bucket, 0, "pairs", _pack(
            dish=dish, width=np.bincount(house, minlength=len(contexts)), customers=customers, everyone=everyone,
            dishes=dishes, split=split, total=total), None))
        out.append((bucket, 0, "seats", _pack(
            dish=live_number[dish[again]], house=house[again], customers=customers[again], dishes=dishes, split=split,
            total=live_number[total], edges=live_edges, tables=np.ones((CHAINS, again.sum()), np.int64),
            kept=np.zeros(again.sum(), np.int64)), None))
        for p in np.flatnonzero(np.diff(edges)):
            mine = order[edges[p]:edges[p + 1]]
            out.append((buckets + p, bucket, "ask", _pack(
                keys=keys[mine], count=count[mine], tables=tables[mine], live=live[mine].sum(keepdims=True)), None))
        return out

    return answer


def _replies(part: int, parent: dict, live: bool, **values: np.ndarray) -> list[tuple]:
    """The values of the words that each bucket asked for, or of its live ones."""
    out, start = [], 0
    for bucket, size, alive in zip(*(parent[k].tolist() for k in ("bucket", "size", "live"))):
        at = parent["at"][start:start + (alive if live else size)]
        start += size
        if len(at):
            out.append((bucket, part, "reply", _pack(**{k: v[..., at] for k, v in values.items()}), None))
    return out


def _open_parent(hot: np.ndarray) -> Callable:
    """Add up the words of a part over all buckets; their counts are the first weights."""
    def answer(part: int, rows: list[tuple]) -> list[tuple]:
        asks = [a for _, _, a in rows]
        keys, at = np.unique(np.concatenate([a["keys"] for a in asks]).astype(np.uint64), return_inverse=True)
        count, tables = (np.bincount(at, np.concatenate([a[k] for a in asks]), len(keys)).astype(np.int64)
                         for k in ("count", "tables"))
        total = _is_in(keys ^ _TOTAL, hot)
        parent = dict(at=at, bucket=np.array([r[0] for r in rows]), size=np.array([len(a["keys"]) for a in asks]),
                      live=np.concatenate([a["live"] for a in asks]), count=count, tables=tables, total=total,
                      chance=np.zeros(len(keys)))
        sums = [float(x[~total].sum()) for x in (count, count > 0, tables)]
        first = np.tile(np.where(total, tables, count).astype(np.float32), (CHAINS, 1))
        return [(part, 0, "parent", _pack(**parent), sums), *_replies(part, parent, True, weight=first)]

    return answer


def seat(customers: np.ndarray, opening: np.ndarray, discount: float,
         rng: np.random.Generator) -> np.ndarray:
    """Tables that the customers of each dish open when they sit down one after the other.

    ``opening`` is the weight of a new table: the restaurant's strength plus its discounted
    tables, times the parent's probability of the dish. Customers come in groups of at most an
    eighth of those seated, and a group's new tables are drawn from one binomial.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    seated = tables.copy()
    active = np.flatnonzero(customers > seated)
    while len(active):
        now, held = seated[active], tables[active]
        group = np.minimum(np.maximum(now // 8, 1), customers[active] - now)
        new = opening[active] / (now - discount * held + opening[active])
        drawn = (rng.random(len(active)) < new).astype(np.int64)
        many = np.flatnonzero(group > 1)
        drawn[many] = rng.binomial(group[many], new[many])
        tables[active] = held + drawn
        seated[active] = now + group
        active = active[customers[active] > now + group]
    return tables


def _seat_bucket(buckets: int, sweep: int, shift: list[float], scale: list[float]) -> Callable:
    """Seat the customers of all repeated pairs anew, in every chain, and report the tables of each word."""
    def answer(bucket: int, rows: list[tuple]) -> list[tuple]:
        seats = next(c for _, k, c in rows if k == "seats")
        weights = [c["weight"] for _, k, c in rows if k == "reply"]
        weight = np.concatenate(weights, axis=1) if weights else np.zeros((CHAINS, 0))
        rng = np.random.default_rng([sweep, bucket])
        dish, house, n = seats["dish"], seats["house"], weight.shape[1]
        more = np.zeros((CHAINS, n), np.int64)
        tables = np.empty(seats["tables"].shape, np.int64)
        for k in range(CHAINS):
            old = seats["tables"][k].astype(np.int64)
            held = seats["dishes"] + np.bincount(house, old - 1, len(seats["dishes"]))
            held[seats["split"]] = weight[k][seats["total"]]
            chance = (weight[k][dish].astype(float) + shift[k]) / scale[k]
            tables[k] = seat(seats["customers"].astype(np.int64),
                             (STRENGTH + DISCOUNT * (held[house] - old)) * chance, DISCOUNT, rng)
            more[k] = np.bincount(dish, tables[k] - 1, n)
            more[k][seats["total"]] = np.bincount(house, tables[k] - 1, len(held))[seats["split"]]
        if sweep >= BURN_IN:
            seats["kept"] = seats["kept"] + (tables - 1).sum(axis=0)
        seats["tables"] = tables
        edges = seats["edges"].tolist()
        return [(bucket, 0, "seats", _pack(**seats), (tables - 1).sum(axis=1).astype(float).tolist()),
                *((buckets + p, bucket, "more", _pack(more=more[:, a:b]), None)
                  for p, (a, b) in enumerate(zip(edges, edges[1:])) if a < b)]

    return answer


def _seat_parent(sweep: int, known: int, guests: list[float]) -> Callable:
    """Seat the tables of all buckets as the parent's customers; after the last sweep, tell the averages."""
    def answer(part: int, rows: list[tuple]) -> list[tuple]:
        parent = next(c for _, k, c in rows if k == "parent")
        more = {s: c["more"] for s, k, c in rows if k == "more"}
        starts = dict(zip(parent["bucket"].tolist(), (np.cumsum(parent["size"], dtype=np.int64) - parent["size"]).tolist()))
        at = [parent["at"][starts[s]:starts[s] + m.shape[1]] for s, m in more.items()]
        at = np.concatenate(at) if at else np.zeros(0, np.int64)
        rng = np.random.default_rng([sweep, part])
        word = ~parent["total"]
        opening = np.full(len(word), (STRENGTH + DISCOUNT * max(known - 1, 0)) / (known + 1))
        weight, sums = np.empty((CHAINS, len(word)), np.float32), []
        for k in range(CHAINS):
            extra = np.concatenate([m[k] for m in more.values()]) if more else at
            customers = parent["tables"] + np.bincount(at, extra, len(word)).astype(np.int64)
            tables = seat(customers * word, opening, DISCOUNT, rng)
            own = customers - DISCOUNT * tables
            weight[k] = own
            sums.append(float(tables.sum()))
            if sweep >= BURN_IN:
                parent["chance"] = parent["chance"] + np.where(word, own / (guests[k] + STRENGTH), own)
        last = sweep == SWEEPS - 1
        values = {"chance": parent["chance"], "count": parent["count"]} if last else {"weight": weight}
        return [(part, 0, "parent", _pack(**parent), sums), *_replies(part, parent, not last, **values)]

    return answer


def _score_bucket(total: int, known: int, spread: float) -> Callable:
    """The share of a bucket's tokens in the scores of every block's documents."""
    samples = CHAINS * (SWEEPS - BURN_IN)

    def answer(bucket: int, rows: list[tuple]) -> list[tuple]:
        pairs, seats = (next(c for _, k, c in rows if k == kind) for kind in ("pairs", "seats"))
        replies = [c for _, k, c in rows if k == "reply"]
        chance, count = (np.concatenate([np.zeros(0), *(r[k] for r in replies)]) for k in ("chance", "count"))
        customers, dish = pairs["customers"].astype(np.int64), pairs["dish"]
        house = np.repeat(np.arange(len(pairs["width"])), pairs["width"])
        kept = np.zeros(len(customers))
        kept[customers > 1] = seats["kept"] / samples
        everyone = pairs["everyone"].astype(float)
        held = pairs["dishes"] + np.bincount(house, kept, len(everyone))
        everyone[pairs["split"]] = count[pairs["total"]]
        held[pairs["split"]] = chance[pairs["total"]] / samples
        own = customers - DISCOUNT * (np.minimum(customers, 1) + kept)
        opened = (STRENGTH + DISCOUNT * held)[house] * (chance[dish] + spread) / samples
        score = np.log10((own + opened) / (everyone[house] + STRENGTH))
        base = np.log10((count[dish] + 0.5) / (total + 0.5 * (known + 1)))
        out = []
        for block, kind, b in rows:
            if kind == "tokens":
                pair = np.repeat(np.cumsum(b["step"], dtype=np.int64), b["texts"])
                texts, row = np.unique(b["row"], return_inverse=True)
                sums = {name: np.bincount(row, b["times"] * of[pair], len(texts)) for name, of in (
                    ("base", base), ("score", score), ("known", (count > 0)[dish]), ("tokens", np.ones(len(dish))))}
                names = {k: b[k] for k in ("ids", "unnamed") if k in b}
                out.append((block, bucket, "scores", _pack(texts=texts, **sums, **names), None))
        return out

    return answer


def _document_scores(table: pa.Table) -> pa.Table:
    """The scores of a block's documents: the sums of what all buckets found."""
    parts = [_unpack(p.as_buffer()) for p in table.column("payload")]
    names = next(p for p in parts if "ids" in p)
    texts = np.concatenate([p["texts"] for p in parts])
    sums = {k: np.bincount(texts, np.concatenate([p[k] for p in parts]), len(names["ids"]))
            for k in ("tokens", "known", "base", "score")}
    return pa.table({
        "doc_id": pa.array(names["ids"].astype(np.int64), mask=names["unnamed"]),
        "n_tokens": sums["tokens"].astype(np.int64), "n_known": sums["known"].astype(np.int64),
        "base_score": sums["base"], "score": sums["score"]})


def _total(messages: DataFrame, kind: str, size: int) -> list[float]:
    """The sums that all messages of a kind report."""
    sums = messages.where(F.col("kind") == kind).agg(*[F.sum(F.col("sums")[i]) for i in range(size)]).first()
    return [s or 0.0 for s in sums]


def corpus_scores(docs: DataFrame, training: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score, perplexity) of every document.

    The model learns from the rows for which ``training`` holds. ``score`` is the log10
    probability of the whole text under the hierarchical model, ``base_score`` that under
    smoothed word frequencies. Null and empty texts consist of the end token alone; repeated rows
    are scored one by one. Without training rows every token is unseen.

    A table opened in a word's restaurant is a customer of the parent, whose own tables draw uniformly from the known
    words and one unseen word. Every sweep of the Gibbs chains seats all customers anew, given the last sweep's tables
    of the other dishes and the parent's last seating. A pair met once always has one table, so only repeated
    pairs are seated. Scores are taken under the tables and predictions averaged over all chains.
    """
    spark, setting = docs.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")  # every sweep shuffles, and nothing reads a shuffle after its table is stored
    try:
        messages, total, known, spread = _sample(docs, training)
    finally:
        spark.conf.set(setting, before)
    scores = _by_target(messages, _score_bucket(total, known, spread)).groupBy("target").applyInArrow(
        _document_scores, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scores.select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))


def _sample(docs: DataFrame, training: Column) -> tuple[DataFrame, int, int, float]:
    """Messages to the buckets after the last sweep, training tokens, known words, and the unseen word's weight."""
    scratch = Scratch(docs.sparkSession, "pitman-yor")
    tokens, hot = hot_contexts(docs)
    buckets = max(min(LEAST_BUCKETS, tokens // 10_000 + 1), tokens // BUCKET_TOKENS)
    opened = scratch.save(_by_target(pack_tokens(docs, training, buckets, hot), _open_bucket(buckets, hot)))
    parent = scratch.save(_by_target(opened.where("kind = 'ask'"), _open_parent(hot)))
    total, known, tables = _total(parent, "parent", 3)
    seats, spread = opened.where("kind = 'seats'"), 0.0
    shift, scale = [1.0] * CHAINS, [total + known + 1] * CHAINS
    for sweep in range(SWEEPS):
        seated = scratch.save(_by_target(
            seats.union(parent.where("kind = 'reply'")), _seat_bucket(buckets, sweep, shift, scale)))
        guests = [tables + more for more in _total(seated, "seats", CHAINS)]
        told = scratch.save(_by_target(
            parent.where("kind = 'parent'").union(seated.where("kind = 'more'")), _seat_parent(sweep, int(known), guests)))
        shift = [(STRENGTH + DISCOUNT * t) / (known + 1) for t in _total(told, "parent", CHAINS)]
        scale = [g + STRENGTH for g in guests]
        if sweep >= BURN_IN:
            spread += sum(a / b for a, b in zip(shift, scale))
        scratch.drop(parent, *([stored] if sweep else []))
        parent, stored, seats = told, seated, seated.where("kind = 'seats'")
    messages = opened.where("kind in ('pairs', 'tokens')").union(seats).union(parent.where("kind = 'reply'"))
    return messages, int(total), int(known), spread
