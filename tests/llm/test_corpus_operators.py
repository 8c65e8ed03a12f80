"""Text corpus operators against brute-force versions, on small made-up texts with odd rows."""

from __future__ import annotations

import math
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from veloscope.llm import decontamination, mixing, passage_attention, personal_data, pitman_yor
from veloscope.llm import quality_rules, quotations, simhash, tokens, toxicity
from veloscope.llm.components import connected_components
from veloscope.operators import components
from veloscope.session import Scratch, read_table

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, n_words string, pass int"
TOKENIZER = "word_bpe_49k.json"


def _prose(rng, words):
    return " ".join("".join(rng.choices(["ba", "ko", "ri", "tu", "me", "la", "so"], k=rng.randint(1, 4)))
                    for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank and long texts, repeated rows, null sources and names that clash with results."""
    rng = random.Random(5)
    texts = [None, "", " \n\t", "x" * 50_000, _prose(rng, 9_000), "one word"] + [_prose(rng, 80) for _ in range(30)]
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", 1, "x", "y", 9) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-2:], DOCS)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, i % 3 == 0 and 1 or 0) for i in range(36)] + [(3, None, None)],
                                 "doc_id long, quality int, toxic int")


def _all_operators(docs, labels, benchmark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return {
        "groups": simhash.simhash_groups(docs),
        "tokens": tokens.token_counts(docs, path),
        "personal": personal_data.personal_data_report(docs),
        "redacted": personal_data.redact_personal_data(docs),
        "rules": quality_rules.judge_quality(docs, labels),
        "model": pitman_yor.corpus_scores(docs, F.col("doc_id") % 2 == 0),
        "attention": passage_attention.quality_scores(docs, labels, F.lit(True)),
        "toxicity": toxicity.toxicity_scores(docs, labels, ["quality", "toxic"]),
        "kept": quality_rules.keep_good(docs, labels),
        "unleaked": decontamination.drop_contaminated(docs, benchmark),
        "mixed": mixing.mixed_documents(docs),
    }


def test_odd_rows_keep_every_document(spark, odd_docs, labels):
    benchmark = spark.createDataFrame([(1, None), (2, ""), (None, "a b c")], "item_id long, text string")
    found = {name: df.collect() for name, df in _all_operators(odd_docs, labels, benchmark).items()}
    n = odd_docs.count()
    for name in ("groups", "tokens", "personal", "redacted", "rules", "model", "attention", "toxicity", "unleaked"):
        assert len(found[name]) == n, name
    assert {r.doc_id for r in found["mixed"]} == set(range(36))
    assert {r.doc_id for r in found["kept"]} <= set(range(4, 36)) and found["kept"][0].n_words == "y"
    by_id = {r.doc_id: r for r in found["tokens"]}
    assert [by_id[i].n_tokens for i in range(3)] == [0, 0, 0] and by_id[4].over_limit
    assert {r.component_id for r in found["groups"] if r.doc_id < 3} == {0}
    assert {r.n_tokens for r in found["model"] if r.doc_id < 3} == {1}


def test_empty_tables_give_empty_results(spark, odd_docs, labels):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for name, df in _all_operators(odd_docs.limit(0), labels.limit(0), benchmark).items():
        assert df.count() == 0, name
    turns = spark.createDataFrame([], "conv_id long, turn long, text string")
    assert quotations.reply_ordered_conversations(turns).count() == 0


def _brute_components(n, pairs):
    group = list(range(n))
    for a, b in pairs:
        old, new = sorted((group[a], group[b]), reverse=True)
        group = [new if g == old else g for g in group]
    return group


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    pairs = [(i, i + 1) for i in range(60)] + [(70, i) for i in range(71, 99)] + [(5, 5)]
    rng.shuffle(pairs)
    found = connected_components(spark.createDataFrame(pairs, "a long, b long"), Scratch(spark, "test"))
    got = {r.node: r.component for r in found.collect()}
    assert [got.get(i, i) for i in range(100)] == _brute_components(100, pairs)


def test_no_table_of_nodes_or_links_is_broadcast(spark):
    nodes = spark.range(1000).select(F.col("id").alias("node"), F.xxhash64("id").alias("fingerprint"))
    links = spark.range(1000).select(F.col("id").alias("node"), (F.col("id") / 2).cast("long").alias("component"))
    for table in (simhash.near_links(nodes, 4, Scratch(spark, "test")), components._large_star(links),
                  components._small_star(links)):
        table.collect()
        assert "Broadcast" not in table._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("max_bits", [1, 4, 6])
def test_every_near_pair_of_fingerprints_meets(max_bits):
    rng = random.Random(max_bits)
    sets = simhash.index_positions(max_bits)
    for _ in range(3000):
        bits = rng.sample(range(64), max_bits)
        same = set(range(8)) - {b // 8 for b in bits}
        assert any(same >= set(s) for s in sets)


@pytest.mark.parametrize("block", [3, 2048])
def test_simhash_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(3)
    base = _prose(rng, 120).split()
    texts = [_prose(rng, 60) for _ in range(20)]
    for _ in range(60):
        changed = list(base)
        changed[rng.randrange(len(base))] = "zz"
        texts.append(" ".join(changed))
    got = {r.doc_id: r for r in simhash.simhash_groups(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    prints = [int(got[i].fingerprint, 16) for i in range(len(texts))]
    near = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    assert [got[i].component_id for i in range(len(texts))] == _brute_components(len(texts), near)
    hashes = [F.xxhash64(F.lit(" ".join(texts[0].split()[k:k + 4]))).alias(f"h{k}") for k in range(57)]
    row = [h & (2**64 - 1) for h in spark.range(1).select(*hashes).first()]
    assert prints[0] == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in row) > len(row))


def test_token_counts_of_pieces_add_up():
    count = tokens.load_counter(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    rng = random.Random(2)
    parts = ["a", "é", " ", "  ", "\n", "'s", "<|endoftext|>", "́", "23", "!!", "\t", " ", "İ", "日本", " '", "word"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]
    assert tokens.PieceCounter(count)(texts) == count(texts)


def test_batches_and_remembered_pieces_are_bounded_by_bytes(monkeypatch):
    texts = ["日本語" * 10, "a" * 50, "b" * 41, "é" * 500, "", "c"]
    assert list(tokens.by_bytes(texts, 91)) == [texts[:1], texts[1:3], texts[3:4], texts[4:]]
    monkeypatch.setattr(tokens, "KNOWN_BYTES", 10_000)
    counter = tokens.PieceCounter(lambda batch: [len(text) for text in batch])
    for i in range(50):
        long = f"x {i}{'y' * 3_000} z"
        assert counter([long, "x"]) == [len(long), 1]
        assert sum(map(len, counter._known)) < 15_000


def test_plain_identifiers_match_their_patterns():
    """Made-up strings of digits, marks and addresses."""
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
                "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    rng = random.Random(4)
    parts = ["1", "25", "4245100581169930", "@", ".", "a", "-", " ", "+", "(", ")", "é", "a.b", "@x.y", "999"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 25)))
        expected = []
        for kind, pattern in patterns.items():
            for m in re.finditer(pattern, text):
                digits = [int(c) for c in m[0] if c.isdigit()]
                luhn = sum(digits[::-2]) + sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])
                if (kind == "email" or kind == "ip" and max(map(int, m[0].split("."))) <= 255
                        or kind == "card" and 14 <= len(digits) <= 19 and luhn % 10 == 0
                        or kind == "phone" and 10 <= len(digits) <= 15):
                    expected.append(personal_data.Span(kind, *m.span()))
        assert personal_data.find_plain(text) == personal_data.in_order(expected), text


@pytest.mark.parametrize("disguised, kind", [
    ("jo.doe [at] mail (dot) example (dot) com", "email"), ("jo at mail dot example dot com", "email"),
    ("ｊｏ＠ｍａｉｌ．com", "email"), ("𝐣𝐨@mail.com", "email"), ("plus one two three four five five five zero one two", "phone"),
    ("٤٢٤٥١٠٠٥٨١١٦٩٩٣٠", "card"), ("4 2 four five 1 0 0 five 8 one 1 6 9 9 3 zero", "card")])
def test_disguised_identifiers_keep_their_place(disguised, kind):
    """Made-up identifiers; nothing of the text around them is marked."""
    text = f"Écrivez: {disguised}, merci."
    span, = personal_data.find_all(text)
    assert (span.kind, text[span.start:span.end], span.plain) == (kind, disguised, False)
    assert personal_data.redact(text, [span]) == f"Écrivez: <{kind.upper()}>, merci."


@pytest.mark.parametrize("address", [
    "jane at example [dot] com", "jane [at] example dot com", "jane at example dot pl", "jane at example dot ch",
    "jane at example dot co dot uk", "jane at mail dot example dot museum", "jane at example [dot] pl",
    "jane (at) mail [dot] example dot photography", "jane@example dot com", "jane at the dot com"])
def test_spoken_addresses_are_found_whole(address):
    """Made-up addresses."""
    text = f"Write to {address}, please."
    assert personal_data.redact(text, personal_data.find_all(text)) == "Write to <EMAIL>, please."


def test_prose_is_not_taken_for_a_disguise():
    assert personal_data.find_all("Look at polka dot dresses at one of two shops (at home).") == []
    assert personal_data.find_all("They met at noon dot matrix printers hummed.") == []


def test_disguised_spans_among_plain_ones_match_all_pairs():
    """Made-up texts; every disguised span is held against every plain one."""
    rng = random.Random(6)
    parts = ["jo@ex.com", "jо@ex.com", "1.2.3.4", "+1 234 567 8901", "４245100581169930", " ", "-", ".", "five", "а",
             "4245100581169930", " [at] ", " dot com", "+", "０"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        changed, plain = personal_data.undisguise(text), personal_data.find_plain(text)
        more = [] if changed is None else [
            personal_data.Span(s.kind, *changed.source(s.start, s.end), False)
            for s in personal_data.find_plain(changed.text)]
        more = [s for s in more if not any(
            p.start <= s.start and s.end <= p.end or p.kind != s.kind and p.start < s.end and s.start < p.end
            for p in plain)]
        assert personal_data.find_all(text) == personal_data.in_order(plain + more), text


def test_texts_full_of_addresses_take_linear_time():
    """A made-up text of megabytes, one letter of it in another script."""
    text = "jo.doe@example.com, +1 234 567 8901; " * 50_000 + "jо@mail.com"
    began = time.process_time()
    assert len(personal_data.find_all(text)) == 100_001
    assert time.process_time() - began < 30


def test_rules_find_bad_texts_and_agree_with_their_expression(spark, sf01):
    docs, labels = read_table(spark, sf01, "documents"), read_table(spark, sf01, "labels")
    judged = quality_rules.judge_quality(docs, labels).join(labels, "doc_id").where("not base_failed").collect()
    assert np.mean([r.kept == (r.quality == 1) for r in judged]) > 0.95
    rng = np.random.default_rng(1)
    table = {"words": rng.uniform(0, 9, 600), "upper_case": rng.uniform(0, 1, 600)}
    bad = (table["words"] > 5) & (table["upper_case"] <= 0.4)
    rules = quality_rules.learn_rules(table, bad)
    caught = np.any([quality_rules.covers(r, table) for r in rules], axis=0)
    assert np.mean(caught == bad) > 0.95


def test_repeated_words_match_marking_each_window():
    rng = random.Random(6)
    for _ in range(500):
        words = [w.encode() for w in rng.choices("abc", k=rng.randint(0, 25))]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        count = Counter(windows)
        marked = {j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 3)}
        assert quality_rules.repeated_words(words) == len(marked)


def test_benchmark_items_are_found_wherever_they_stand(spark):
    rng = random.Random(7)
    items = [(i, _prose(rng, rng.randint(8, 60)).capitalize() + "? " + _prose(rng, 12) + ".") for i in range(40)]
    docs, planted = [], set()
    for i in range(200):
        text = _prose(rng, rng.randint(0, 400)).split()
        if i % 4 == 0:
            at = rng.randint(0, len(text))
            text[at:at] = items[i % 40][1].upper().split()
            planted.add((i, i % 40))
        if i % 4 == 1:  # the question alone is no leak
            text += items[i % 40][1].split("?")[0].split()
        docs.append((i, " ".join(text)))
    found = decontamination.benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"),
                                              spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == planted


@pytest.mark.parametrize("item", ["Ba ko ri tu me la? So thenanen.", "Ba ko ri ? Tu me la so ba “thenanen” !"])
@pytest.mark.parametrize("around", ["{}", "{}$$$", "{}!!", "(«{}»)", "so {} - so"])
def test_marks_at_the_ends_of_words_hide_no_item(item, around):
    """Made-up items, with marks glued to them."""
    index = decontamination.ItemIndex([(1, item.encode()), (2, b"La la la? So so so."), (3, b"+ - ?")])
    text = "tu " + around.format(item) + " me"
    assert [m[:2] for m in index.matches([text.encode()], 0.6, 0.8)] == [(0, 1)]


def _bm25_shares(items, passage):
    """Score of every item for a passage by the BM25 formula, as a share of its own text's score."""
    words = [t.decode().lower().replace("?", "").replace(".", "").split() for _, t in items]
    mean = sum(map(len, words)) / len(words)
    for own in words:
        weight = {}
        for w in own:
            held, tf = sum(w in other for other in words), own.count(w)
            weight[w] = math.log(1 + (len(words) - held + 0.5) / (held + 0.5)) * 2.2 * tf / (
                tf + 1.2 * (0.25 + 0.75 * len(own) / mean))
        yield sum(v for w, v in weight.items() if w in passage) / sum(weight.values())


@pytest.mark.parametrize("cells", [100, 1_000_000])
def test_index_retrieves_what_the_formula_does(monkeypatch, cells):
    monkeypatch.setattr(decontamination, "CELLS", cells)
    rng = random.Random(11)
    items = [(i, f"{_prose(rng, rng.randint(3, 30))}? {_prose(rng, 6)}.".encode()) for i in range(60)]
    index = decontamination.ItemIndex(items)
    number = {item: k for k, item in enumerate(index.ids)}
    texts = [_prose(rng, 30).split() + items[i % 60][1].decode().replace("?", "").replace(".", "").split()[:i]
             for i in range(40)]
    known = [(index.terms[w.encode()], i) for i, t in enumerate(texts) for w in t if w.encode() in index.terms]
    joined = np.arange(40) % 3 > 0
    joined[-1] = False
    got = {(at, item): score for at, item, score in index.retrieve(*np.array(known).T, joined, 0.3)}
    expected = {}
    for i, text in enumerate(texts):
        passage = {*text, *(texts[i + 1] if joined[i] else ())}
        expected |= {(i, number[k]): score for k, score in enumerate(_bm25_shares(items, passage)) if score >= 0.3}
    assert got.keys() == expected.keys() and len(got) > 20
    assert all(got[k] == pytest.approx(expected[k]) for k in got)


def test_division_of_the_index_changes_no_score(spark, monkeypatch):
    rng = random.Random(12)
    items = [(i, f"{_prose(rng, 20)}? {_prose(rng, 9)}.") for i in range(30)]
    docs = spark.createDataFrame([(i, f"{_prose(rng, 50)} {t} {_prose(rng, 9)}") for i, t in items],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole = sorted(decontamination.benchmark_matches(docs, benchmark).collect())
    monkeypatch.setattr(decontamination, "INDEX_WORDS", 100)
    parts = sorted(decontamination.benchmark_matches(docs, benchmark).collect())
    assert len(whole) >= 30 and [r[:2] for r in parts] == [r[:2] for r in whole]
    assert [r.score for r in parts] == pytest.approx([r.score for r in whole])


def test_long_texts_full_of_items_take_linear_time():
    """A made-up text of megabytes that repeats the items of a large benchmark."""
    rng = random.Random(13)
    words = [f"w{i}" for i in range(20_000)]
    items = [(i, f"{' '.join(rng.choices(words, k=14))}? {' '.join(rng.choices(words, k=6))}.".encode())
             for i in range(5_000)]
    index = decontamination.ItemIndex(items)
    assert sum(a.nbytes for a in vars(index).values() if isinstance(a, np.ndarray)) < 10_000_000
    began = time.process_time()
    found = {m[1] for m in index.matches([b" ".join(t for _, t in items * 4)], 0.6, 0.8)}
    assert found == set(range(5_000)) and time.process_time() - began < 60


def _tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def test_each_previous_word_has_its_own_followers(spark):
    """Contexts with the same ending, followed by words that are rare in the corpus."""
    rng = random.Random(8)
    texts = [_prose(rng, 2_000) for _ in range(120)] + ["stone left"] * 2 + ["phone right"] * 2
    docs = [(i, t) for i, t in enumerate([*texts, "stone left", "stone right", "phone left", "phone right"])]
    scores = pitman_yor.corpus_scores(spark.createDataFrame(docs, "doc_id long, text string"),
                                      F.col("doc_id") < len(texts))
    score = {r.doc_id - len(texts): r.score for r in scores.collect()}
    assert min(score[0], score[3]) > max(score[1], score[2]) + 1


@pytest.mark.parametrize("hot_share", [1e-3, 2.0])
def test_predictions_of_all_texts_add_up_to_one(spark, monkeypatch, hot_share):
    """A text's score walks from its start over its words to its end. Scores of one and two words give the matrix
    of all steps, scaled; its largest eigenvalue is 1 if the predictions after every word add up to 1."""
    monkeypatch.setattr(pitman_yor, "HOT_SHARE", hot_share)  # all contexts split, or none
    monkeypatch.setattr(pitman_yor, "BLOCK_TOKENS", 3_000)
    rng = random.Random(7)
    words = ["a", "b", "c", "d", "unseen"]
    learnt = [" ".join(rng.choices(words[:4], [9, 4, 2, 1], k=rng.randint(0, 12))) for _ in range(3_000)]
    asked = ["", *words, *(f"{v} {w}" for v in words for w in words)]
    docs = spark.createDataFrame(list(enumerate(learnt + asked)), "doc_id long, text string")
    rows = pitman_yor.corpus_scores(docs, F.col("doc_id") < len(learnt)).where(F.col("doc_id") >= len(learnt))
    chance = {asked[r.doc_id - len(learnt)]: 10 ** r.score for r in rows.collect()}
    steps = np.ones((6, 6))
    steps[0] = [chance[w] for w in ["", *words]]
    for i, v in enumerate(words):
        steps[i + 1, 1:] = [chance[f"{v} {w}"] / chance[v] for w in words]
    assert max(abs(np.linalg.eigvals(steps))) == pytest.approx(1, abs=1e-5)


def test_restaurants_beat_word_frequencies(spark, sf01):
    docs = read_table(spark, sf01, "documents")
    rows = pitman_yor.corpus_scores(docs, F.col("doc_id") % 5 != 1).collect()
    held_out = [r for r in rows if r.doc_id % 5 == 1]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    counts = Counter(w for r in docs.where("doc_id % 5 <> 1").collect() for w in _tokens(r.text))
    total = sum(counts.values())
    texts = {r.doc_id: _tokens(r.text) for r in docs.collect()}
    for r in rows[:100]:
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in texts[r.doc_id])
        assert r.base_score == pytest.approx(base) and r.n_known == sum(w in counts for w in texts[r.doc_id])


def test_mixture_meets_its_target(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_DOCS", 20)
    monkeypatch.setattr(mixing, "BLOCK_TOKENS", 2_000)
    docs = spark.createDataFrame([(i, "a b c d e", "big" if i % 10 else f"small{i % 3}") for i in range(3000)],
                                 "doc_id long, text string, source string")
    rows = mixing.mix_sources(docs, max_repeats=3.0).collect()
    read = Counter(r.source for r in rows)
    assert read["big"] == 2700 and len({r.doc_id for r in rows}) == 3000
    assert all(read[s] == pytest.approx(300, abs=2) for s in ("small0", "small1", "small2"))
    blocks = defaultdict(Counter)
    for r in rows:
        blocks[r.block][r.source] += 1
    assert all(c["big"] / sum(c.values()) == pytest.approx(0.75, abs=0.02) for c in blocks.values())
    spent = mixing.mix_sources(docs, None, entropy=0.9, budget=6_000).collect()
    shares = np.array(list(Counter(r.source for r in spent).values())) / len(spent)
    assert sum(r.n_tokens for r in spent) == pytest.approx(6_000, rel=0.01)
    assert -(shares * np.log(shares)).sum() / math.log(4) == pytest.approx(0.9, abs=0.01)


@pytest.mark.parametrize("words", [93, 99, 161])
def test_source_read_once_keeps_texts_without_words(spark, words):
    docs = [(i, "" if i else "a " * words, "s") for i in range(40)]
    mixed = mixing.mix_sources(spark.createDataFrame(docs, "doc_id long, text string, source string"))
    assert sorted(r.doc_id for r in mixed.collect()) == list(range(40))


def test_attention_gradient_and_held_out_accuracy(spark, sf01):
    rng = np.random.default_rng(4)
    bags = [rng.normal(size=(n, passage_attention.FEATURES)) for n in (1, 4, 2)]
    target, model = np.array([1.0, 0.0, 1.0]), passage_attention.AttentionModel()
    slope = model._gradient(bags, target)
    for name in ("encode", "content", "gate", "attend", "classify", "bias"):
        weight = model.weights[name]
        at = tuple(0 for _ in weight.shape)
        loss, kept = [], weight[at]
        for step in (1e-5, -1e-5):
            weight[at] = kept + step
            p = model.score(bags)
            loss.append(-np.mean(target * np.log(p) + (1 - target) * np.log(1 - p)))
        weight[at] = kept
        assert slope[name][at] - 1e-4 * kept == pytest.approx((loss[0] - loss[1]) / 2e-5, abs=1e-6)
    docs, labels = read_table(spark, sf01, "documents"), read_table(spark, sf01, "labels")
    scored = passage_attention.quality_scores(docs, labels, F.col("doc_id") % 4 != 2)
    rows = scored.join(labels, "doc_id").where("doc_id % 4 = 2").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.9


def test_chain_predicts_each_category(spark):
    """Made-up mild words stand for abuse."""
    rng = random.Random(8)
    rows, flags = [], []
    for i in range(600):
        rude, threat = i % 5 == 0, i % 10 == 0
        words = _prose(rng, 40).split() + ["turnip!"] * rude + ["Begone"] * threat
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
        if i < 400:
            flags.append((i, int(rude), int(threat), int(rude or threat)))
    found = toxicity.toxicity_scores(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame(flags, "doc_id long, rude int, threat int, toxic int"), ["rude", "threat", "toxic"])
    for r in found.collect():
        assert (r.p_rude > 0.5, r.p_threat > 0.5, r.flagged) == (r.doc_id % 5 == 0, r.doc_id % 10 == 0, r.doc_id % 5 == 0)


def test_replies_are_linked_to_what_they_quote(spark):
    """A made-up mail thread with nested, partial and unknown quotations and repeated texts."""
    turns = [
        (1, 0, "Shall we meet?\nOn Monday."), (1, 1, "> shall we  meet\nYes."), (1, 2, "> > Shall we meet?\n>Yes.\nFine."),
        (1, 3, "> Never said by anyone\nHello?"), (1, 4, "> On Monday.\nRather Tuesday."), (1, 5, "Yes."),
        (1, 6, "> > Fine.\n> lost words\nAgain."), (1, 7, None), (1, 5, "Yes."), (2, 0, "> Fine.\nElsewhere."), (None, 1, "x")]
    rows = quotations.reply_ordered_conversations(
        spark.createDataFrame(turns, "conv_id long, turn long, text string")).collect()
    assert len(rows) == len(turns)
    got = {(r.conv_id, r.turn): (r.thread, r.parent, r.depth, r.text) for r in rows}
    assert got[1, 1] == (0, 0, 1, "Yes.") and got[1, 2] == (0, 1, 2, "Fine.")
    assert got[1, 3] == (3, None, 0, "Hello?") and got[1, 4] == (0, 0, 1, "Rather Tuesday.")
    assert got[1, 6] == (0, 2, 3, "Again.") and got[1, 7] == (7, None, 0, None) and got[2, 0][:3] == (0, None, 0)
    assert [r.turn for r in rows if r.conv_id == 1 and r.thread == 0] == [0, 1, 4, 2, 6]


def test_long_reply_chains(spark):
    turns = [(1, 0, "text 0")] + [(1, i, f"> text {i - 1}\ntext {i}") for i in range(1, 200)]
    rows = quotations.reply_ordered_conversations(spark.createDataFrame(turns, "conv_id long, turn long, text string"))
    assert [(r.turn, r.thread, r.depth) for r in rows.collect()] == [(i, 0, i) for i in range(200)]


def test_rewrapped_and_nested_quotes_find_their_origin(spark):
    """Made-up messages whose quotations have other line breaks than the originals."""
    turns = [
        (1, "Shall we meet at the old\nharbour on Monday?\n\nBring the maps."),
        (2, "> Shall we meet\n> at the old harbour on\n> Monday?\nMonday suits me, but\nnot before noon."),
        (3, ">> Shall we meet at the old harbour\n>> on Monday?\n> Monday suits me,\n> but not before noon.\nNoon then."),
        (4, "> Shall we meet at the old harbour on Monday? Bring\n> the maps.\nWhich maps?"),
        (5, "> the maps\nNobody wrote this line alone."), (6, "> > >\n>\n\n"), (7, "> Bring the\n>> maps.\nSomething else.")]
    found = quotations.reply_ordered_conversations(
        spark.createDataFrame([(1, *t) for t in turns], "conv_id long, turn long, text string")).collect()
    assert {r.turn: r.parent for r in found} == {1: None, 2: 1, 3: 2, 4: 1, 5: None, 6: None, 7: None}
    assert {r.turn: r.linked_passages for r in found} == {1: 0, 2: 1, 3: 2, 4: 1, 5: 0, 6: 0, 7: 0}
