"""Quality filtering by a learned list of threshold rules over text statistics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veloscope.llm.sampling import labelled_sample

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\r\x0b\x0c"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_upper", "n_marks", "n_distinct"]

#: Documents with fewer words, or with a larger percentage of repeated words, always fail.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Labelled documents used for learning rules, at most.
FIT_ROWS = 20_000


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words inside windows of ``window`` words that the text has twice or more."""
    windows = list(zip(*[words[i:] for i in range(window)]))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    total = end = 0
    for start, words_here in enumerate(windows):
        if found[words_here] > 1:
            total += start + window - max(start, end)
            end = start + window
    return total


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The values of COUNTS for one text; all zero without words."""
    text = text or b""
    words = text.split()
    if not words:
        return (0,) * len(COUNTS)
    lines = [line for line in text.split(b"\n") if line.strip()]
    solid = text.translate(None, WHITE_SPACE)
    return (
        len(words),
        len(solid.decode("utf-8", "replace")),
        sum(map(text.count, [bytes([c]) for c in SYMBOLS])),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(solid) - len(solid.translate(None, UPPER)),
        text.count(b"!") + text.count(b"?"),
        len(set(words)),
    )


def with_counts(docs: DataFrame, *keep: Column | str) -> DataFrame:
    """The columns ``keep`` and COUNTS of every document, each count a long."""
    texts = docs.select(F.col("text").cast("binary").alias("counted"), *keep)
    schema = T.StructType([*texts.schema.fields[1:], *(T.StructField(n, T.LongType()) for n in COUNTS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = chain.from_iterable(text_counts(t.as_py()) for t in batch.column(0))
            table = np.fromiter(flat, np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], *(pa.array(table[:, i]) for i in range(len(COUNTS)))],
                schema.names)

    return texts.mapInArrow(run, schema)


def features() -> dict[str, Column]:
    """The statistics that rules may test, as expressions over COUNTS; never null."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "words": F.col("n_words").cast("double"),
        "chars_per_word": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "marks_per_word": F.col("n_marks") / words,
        "lines_per_word": F.col("n_lines") / words,
        "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated_words": F.col("n_repeat_words") / words,
        "distinct_words": F.col("n_distinct") / words,
        "upper_case": F.col("n_upper") / F.greatest("word_chars", F.lit(1)),
    }


@dataclass(frozen=True)
class Condition:
    """One threshold test of a statistic."""

    feature: str
    above: bool
    threshold: float

    def expression(self) -> Column:
        value = features()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        value = table[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(table.values()))), bool)
    for condition in rule:
        out &= condition.holds(table)
    return out


def _best_condition(table: dict[str, np.ndarray], bad: np.ndarray, inside: np.ndarray,
                    steps: int) -> tuple[float, Condition] | None:
    """The condition with the highest information gain over the rows inside the rule so far."""
    p0, n0 = (inside & bad).sum(), (inside & ~bad).sum()
    before, best = np.log2(p0 / (p0 + n0)), None
    for name, value in table.items():
        here, wrong = value[inside], bad[inside]
        cuts = np.unique(np.quantile(here, np.linspace(0, 1, steps + 1)[:-1], method="lower"))
        order = np.argsort(here, kind="stable")
        upto = np.searchsorted(here[order], cuts, side="right")
        p_low = np.concatenate(([0], np.cumsum(wrong[order])))[upto]
        for above, p, total in ((False, p_low, upto), (True, p0 - p_low, len(here) - upto)):
            gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / np.maximum(total, 1)) - before), 0)
            k = int(gain.argmax())
            if best is None or gain[k] > best[0]:
                higher = here[here > cuts[k]]
                middle = (cuts[k] + higher.min()) / 2 if len(higher) else cuts[k]
                best = float(gain[k]), Condition(name, above, float(middle))
    return best if best and best[0] > 1e-9 else None


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.9,
                max_rules: int = 16, max_conditions: int = 4, steps: int = 64) -> list[Rule]:
    """Rules that pick out bad rows, found one after the other by sequential covering.

    Each rule grows on two thirds of the rows still uncovered, one threshold at a time by
    information gain, and is then pruned from its end while that raises its precision on the
    last third. Learning stops at a rule whose precision there is below ``min_precision``, or
    when no bad rows are left. Rows are used in the order given, so equal input gives equal rules.
    """
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    third = np.arange(len(bad)) % 3 == 2
    while len(rules) < max_rules:
        grow, prune = left & ~third, left & third
        if not (grow & bad).any():
            break
        rule: Rule = ()
        inside = grow.copy()
        while len(rule) < max_conditions and (inside & ~bad).any():
            found = _best_condition(table, bad, inside, steps)
            if found is None:
                break
            rule += (found[1],)
            inside &= found[1].holds(table)
        choices = [(_precision(rule[:k], table, bad, prune), -k, rule[:k])
                   for k in range(1, len(rule) + 1)]
        if not choices:
            break
        rule = max(choices)[2]
        caught = covers(rule, table) & prune
        if not caught.any() or bad[caught].mean() < min_precision:
            break
        rules.append(rule)
        left &= ~covers(rules[-1], table)
    return rules


def _precision(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> float:
    """Share of bad rows among those that the rule covers, moved towards a half for few rows."""
    inside = covers(rule, table) & rows
    return ((inside & bad).sum() + 1) / (inside.sum() + 2)


def keep_expression(rules: list[Rule]) -> Column:
    """The ordered conditional over COUNTS: false at the first rule that holds, else true."""
    verdict = None
    for rule in rules:
        test = rule[0].expression()
        for condition in rule[1:]:
            test = test & condition.expression()
        verdict = F.when(test, F.lit(False)) if verdict is None else verdict.when(test, F.lit(False))
    return F.lit(True) if verdict is None else verdict.otherwise(F.lit(True))


def base_failed() -> Column:
    """Whether a text is too short or repeats itself too much to be judged any further."""
    return (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)


def fit_quality_rules(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> list[Rule]:
    """Rules for rejecting documents, learned from ``labels.quality`` (0: bad, 1: good).

    At most ``fit_rows`` labelled documents are used; only their statistics reach the driver.
    Without usable labels there are no rules, and only the fixed limits reject documents.
    """
    sample = with_counts(labelled_sample(docs, labels, ["quality"], fit_rows), "doc_id", "quality")
    table = sample.where(~base_failed()).select(
        "doc_id", "quality", *[c.alias(n) for n, c in features().items()]).toPandas()
    table = table.sort_values("doc_id", kind="stable")
    return learn_rules({n: table[n].to_numpy(float) for n in features()},
                       table["quality"].to_numpy() == 0)


def judge_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept).

    Every row of ``docs`` gets a row, repeated or not. Null and empty texts have zero counts and
    fail the fixed limits; other columns of ``docs`` are ignored.
    """
    rules = fit_quality_rules(docs, labels, fit_rows)
    return (
        with_counts(docs, "doc_id")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & keep_expression(rules))
        .select("doc_id", *COUNTS[:5], "base_failed", "kept")
    )


def keep_good(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """The documents that ``judge_quality`` keeps; texts are judged where they are, without a join."""
    rules = fit_quality_rules(docs, labels, fit_rows)
    judged = with_counts(docs, F.struct(*docs.columns).alias("document"))
    return judged.where(~base_failed() & keep_expression(rules)).select("document.*")
