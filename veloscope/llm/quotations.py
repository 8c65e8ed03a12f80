"""Conversations rebuilt from quotations: replies linked to what they quote, without the quotes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veloscope.session import Scratch

KEY = ["conv_id", "turn"]
_QUOTE_MARKS = r"^(?:[ \t]{0,3}>)+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once per row."""
    return F.transform(F.array(value), use)[0]


def _level(line: Column) -> Column:
    """Quote marks in front of a line; none for text that the message's author wrote."""
    return F.length(F.regexp_replace(F.regexp_extract(line, _QUOTE_MARKS, 0), "[^>]", ""))


def _normal(line: Column) -> Column:
    """A line without quote marks, in lower case, its letters and digits alone."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, _QUOTE_MARKS, "")), r"[^\p{L}\p{N}]+", " "))


def _joined(lines: Column) -> Column:
    """The words of several lines, wherever the line breaks are."""
    return F.array_join(F.transform(lines, lambda line: line["words"]), " ")


def _passages(lines: Column) -> Column:
    """Runs of lines at one quote level without a blank line, and all that the author wrote, as one text each."""
    begins = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: (i == 0) | _let(
        F.get(lines, i - 1), lambda above: (above["words"] == "") | (above["level"] != F.get(lines, i)["level"])))
    runs = _let(begins, lambda begins: F.transform(begins, lambda i, k: F.struct(
        F.get(lines, i)["level"].alias("level"),
        _joined(F.slice(lines, i + 1, F.coalesce(F.get(begins, k + 1), F.size(lines)) - i)).alias("words"))))
    own = F.filter(lines, lambda line: (line["level"] == 0) & (line["words"] != ""))
    return F.transform(F.concat(runs, F.array(F.struct(F.lit(0).alias("level"), _joined(own).alias("words")))),
                       lambda run: F.struct(run["level"].alias("level"), F.trim(run["words"]).alias("words")))


def parsed_quotes(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, whole, level, words): passages and single lines as 128-bit hash pairs.

    ``whole`` tells passages from lines. Lines find quotations of a part of a passage; passages
    those whose line breaks have moved. What a message repeats at the same level counts once.
    """
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\r?\n"), lambda line: F.struct(
        _level(line).alias("level"), _normal(line).alias("words")))

    def hashed(texts: Column, whole: bool) -> Column:
        return F.transform(F.filter(texts, lambda t: t["words"] != ""), lambda t: F.struct(
            F.lit(whole).alias("whole"), t["level"].alias("level"),
            F.struct(F.xxhash64(t["words"]).alias("a"), F.xxhash64(F.lit("second"), t["words"]).alias("b")).alias("words")))

    return messages.select(*KEY, F.inline(_let(lines, lambda lines: F.array_distinct(
        F.concat(hashed(lines, False), hashed(_passages(lines), True))))))


def own_text(text: Column) -> Column:
    """The message without its quoted lines; null stays null."""
    kept = F.filter(F.split(text, "\r?\n"), lambda line: _level(line) == 0)
    return F.trim(F.array_join(kept, "\n"))


def quote_links(quotes: DataFrame) -> DataFrame:
    """(conv_id, turn, level, origin, n_passages, n_lines): where the text of each quote level comes from.

    A passage or line belongs to the message of the conversation that wrote it first, if that came
    before the quoting one; a level to the message that has most of its passages, then most of its
    lines, the first of several. First authors are found by a combined minimum, so a line that very
    many messages share meets no more than one row.
    """
    wrote = quotes.where("level = 0").groupBy("conv_id", "words").agg(F.min("turn").alias("origin"))
    quoted = quotes.where("level > 0").join(wrote, ["conv_id", "words"]).where("origin < turn")
    votes = quoted.groupBy(*KEY, "level", "origin").agg(
        F.count_if("whole").alias("n_passages"), F.count_if(~F.col("whole")).alias("n_lines"))
    return votes.groupBy(*KEY, "level").agg(F.max_by(
        F.struct("origin", "n_passages", "n_lines"), F.struct("n_passages", "n_lines", -F.col("origin"))).alias("best")
    ).select(*KEY, "level", "best.*")


def reply_trees(replies: DataFrame, scratch: Scratch) -> DataFrame:
    """(conv_id, turn, thread, depth) from (conv_id, turn, parent), parent null for first messages.

    ``thread`` is the turn that began the chain of replies. Every pass doubles the distance that a
    message looks up its chain, so a chain of n replies takes log2(n) passes.
    """
    state = scratch.save(replies.select(
        *KEY, F.col("parent").alias("up"), F.coalesce("parent", "turn").alias("thread"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).cast("long").alias("depth")))
    while state.where("up is not null").limit(1).count():
        above = state.select("conv_id", F.col("turn").alias("up"), F.col("up").alias("next"),
                             F.col("thread").alias("top"), F.col("depth").alias("more"))
        moved = state.where("up is not null").join(above, ["conv_id", "up"]).select(
            *KEY, F.col("next").alias("up"), F.col("top").alias("thread"),
            (F.col("depth") + F.col("more")).alias("depth"))
        following = scratch.save(state.where("up is null").unionByName(moved))
        scratch.drop(state)
        state = following
    return state.drop("up")


def reply_ordered_conversations(messages: DataFrame) -> DataFrame:
    """Messages in reply order, without quotes, each with its thread, parent and depth.

    ``messages`` has conv_id, turn, text and any further columns, which are kept. A message
    answers the origin of its outermost linked quote; one that quotes nothing known begins a
    thread. Rows are sorted by conversation, thread, depth and turn. Null texts stay null and
    quote nothing; rows with equal conv_id and turn count as one message and each keep their
    text; rows with a null in either begin a thread of their own. Columns of the input that are
    named like a result are replaced.
    """
    scratch = Scratch(messages.sparkSession, "quotations")
    whole = messages.where("conv_id is not null and turn is not null")
    links = quote_links(scratch.save(parsed_quotes(whole)))
    parents = links.groupBy(*KEY).agg(
        F.min_by("origin", "level").alias("parent"), F.count("*").alias("linked_levels"),
        F.sum("n_passages").alias("linked_passages"), F.sum("n_lines").alias("linked_lines"))
    replies = scratch.save(whole.select(*KEY).distinct().join(parents, KEY, "left"))
    trees = reply_trees(replies, scratch).join(replies, KEY)
    named = ["thread", "parent", "depth", "linked_levels", "linked_passages", "linked_lines"]
    kept = [c for c in messages.columns if c not in (*KEY, "text", *named)]
    return (
        messages.select(*KEY, *kept, own_text(F.col("text")).alias("text")).join(trees, KEY, "left")
        .select(*KEY, F.coalesce("thread", "turn").alias("thread"), "parent",
                *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in named[2:]], *kept, "text")
        .orderBy("conv_id", "thread", "depth", "turn")
    )
