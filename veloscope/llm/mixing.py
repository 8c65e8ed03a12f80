"""Mixing sources to target weights: temperature scaling, then budgeted block permutations."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from veloscope.llm.sampling import document_key
from veloscope.session import Scratch

#: Parts into which one pass over the sources cuts the range of exponents, and passes.
SPLITS = 16
PASSES = 8
#: Documents of a source whose running token total is taken in one task, on average.
GROUP_DOCS = 5_000
#: Tokens of one block of the mixed sequence.
BLOCK_TOKENS = 1_000_000


def word_count(text: Column) -> Column:
    """Words of a text, by its runs of characters other than ASCII white space."""
    padded = F.regexp_replace(F.coalesce(text, F.lit("")), r"^[ \t-\r]+|[ \t-\r]+$", "")
    return F.when(padded == "", 0).otherwise(F.size(F.split(padded, r"[ \t-\r]+"))).cast("long")


def solve_exponent(shares: DataFrame, max_repeats: float | None = None,
                   entropy: float | None = None) -> float:
    """The exponent between 0 and 1 under which weights ``share ** exponent`` meet the target.

    From 1, the sources' own shares, towards 0, equal weights, small sources are repeated more.
    ``max_repeats`` takes the smallest exponent under which no source is read more often than so
    many times the least repeated one; ``entropy`` takes the largest under which the weights'
    entropy is at least that fraction of the highest possible one. The exponent is bisected:
    each pass tries several values in one aggregation, so only sums reach the driver.
    """
    if (max_repeats is None) == (entropy is None):
        raise ValueError("give either max_repeats or entropy")
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * k / SPLITS for k in range(SPLITS + 1)]
        power = [F.pow("share", F.lit(a)) for a in tried]
        count, least, most, *sums = shares.agg(
            F.count("*"), F.min("share"), F.max("share"), *map(F.sum, power),
            *[F.sum(p * F.log(p)) for p in power]).first()
        if count < 2:
            return 1.0
        if max_repeats is not None:
            repeats = [(most / least) ** (1 - a) for a in tried]
            first = next((k for k, r in enumerate(repeats) if r <= max_repeats), SPLITS)
            if first == 0:
                return tried[0]
            low, high = tried[first - 1], tried[first]
        else:
            got = [math.log(z) - s / z for z, s in zip(sums, sums[SPLITS + 1:])]
            last = max((k for k, h in enumerate(got) if h >= entropy * math.log(count)), default=0)
            if last == SPLITS:
                return tried[SPLITS]
            low, high = tried[last], tried[last + 1]
    return high if max_repeats is not None else low


def source_weights(sizes: DataFrame, max_repeats: float | None = None,
                   entropy: float | None = None, budget: int | None = None) -> DataFrame:
    """``sizes`` (source, tokens, docs) with ``weight`` and ``passes``, the times a source is read.

    The passes spend ``budget`` tokens; without one, the least repeated source is read once, so
    nothing is left out. A source without tokens has weight zero and is read once.
    """
    filled = sizes.where("tokens > 0")
    total = filled.agg(F.sum("tokens")).first()[0] or 1
    share = F.col("tokens") / total
    exponent = solve_exponent(filled.select(share.alias("share")), max_repeats, entropy)
    raw = F.when(F.col("tokens") > 0, F.pow(share, F.lit(exponent)))
    scale, least = filled.agg(F.sum(raw), F.min(raw / F.col("tokens"))).first()
    repeats = raw / F.col("tokens")
    if budget is not None:
        passes = repeats * F.lit(budget / (scale or 1.0))
    else:  # never a rounding error below one, which would cut the end of a source
        passes = F.greatest(repeats / F.lit(least or 1.0), F.when(raw.isNotNull(), 1.0))
    return (
        sizes.withColumn("weight", F.coalesce(raw / F.lit(scale or 1.0), F.lit(0.0)))
        .withColumn("passes", F.coalesce(passes, F.lit(1.0)))
    )


def mix_sources(docs: DataFrame, max_repeats: float | None = 2.0, entropy: float | None = None,
                budget: int | None = None) -> DataFrame:
    """(doc_id, source, n_tokens, pass, block, position, weight): documents in a mixed sequence.

    Every pass over a source takes its documents in a new random order; the last pass stops when
    the source's share of the budget is spent. Sources are interleaved so that each block of the
    sequence holds them in their target weights; ``position`` orders documents within a block.
    Running totals are taken over groups of documents, then within each group, so a source of
    any size is spread over many tasks. Null texts count as empty, null sources as one source of
    their own. Rows without doc_id are ignored, repeated rows are separate documents.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    sized = scratch.save(docs.where("doc_id is not null").select(
        "doc_id", "source", word_count(F.col("text")).alias("n_tokens")))
    sizes = scratch.save(sized.groupBy("source").agg(
        F.sum("n_tokens").alias("tokens"), F.count("*").alias("docs")))
    weights = scratch.save(source_weights(sizes, max_repeats, entropy, budget))
    blocks = weights.agg(F.sum(F.col("passes") * F.col("tokens"))).first()[0] or 0.0
    blocks = max(1, math.ceil(blocks / BLOCK_TOKENS))

    place = F.xxhash64("doc_id", "pass")
    group = F.pmod(F.shiftright(place, 20), F.ceil(F.col("docs") / GROUP_DOCS))
    dealt = (
        sized.withColumnRenamed("source", "from")
        .join(weights, F.col("from").eqNullSafe(F.col("source"))).drop("from")
        .withColumn("pass", F.explode(F.sequence(F.lit(1), F.ceil("passes").cast("int"))))
        .withColumn("place", place)
        .withColumn("group", group)
    )
    keys = ["source", "pass", "group"]
    before = Window.partitionBy("source", "pass").orderBy("group").rowsBetween(
        Window.unboundedPreceding, -1)
    groups = (
        dealt.groupBy(*keys).agg(F.sum("n_tokens").alias("group_tokens"))
        .withColumn("group_start", F.coalesce(F.sum("group_tokens").over(before), F.lit(0)))
        .select(*[F.col(k).alias(f"of_{k}") for k in keys], "group_start")
    )
    inside = Window.partitionBy(*keys).orderBy("place", "doc_id").rowsBetween(
        Window.unboundedPreceding, -1)
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys]
    read = (F.col("pass") - 1) * F.col("tokens") + F.col("start")
    share_read = read / F.greatest(F.col("tokens") * F.col("passes"), F.lit(1.0))
    return (
        dealt.withColumn("within", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
        .join(groups, same[0] & same[1] & same[2])
        .withColumn("start", F.col("group_start") + F.col("within"))
        .where((F.col("pass") <= F.floor("passes")) | (read < F.col("tokens") * F.col("passes")))
        .select("doc_id", "source", "n_tokens", "pass",
                F.least(F.floor(share_read * blocks), F.lit(blocks - 1)).alias("block"),
                F.xxhash64("place").alias("position"), "weight")
    )


def mixed_documents(docs: DataFrame, max_repeats: float = 2.0) -> DataFrame:
    """The documents in their mixed sequence, with pass, block and position beside their columns.

    Rows with the same doc_id move together, as do rows without one that have the same text.
    """
    key = document_key(docs)
    order = mix_sources(docs.select(key.alias("doc_id"), "source", "text"), max_repeats).groupBy(
        "doc_id", "pass", "position").agg(F.min("block").alias("block")).withColumnRenamed("doc_id", "document")
    places = ("pass", "block", "position")
    return docs.join(order, key == order["document"]).select(
        *[docs[c] for c in docs.columns if c not in places], *[order[c] for c in places])
