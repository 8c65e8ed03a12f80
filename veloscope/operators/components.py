"""Connected components of a large set of links, by alternating star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) of every linked node but the smallest of its component.

    ``links`` has two long columns, ``a`` and ``b``. Each pass ties all larger neighbours of a
    node to its smallest neighbour, then all smaller ones, until only stars around the smallest
    node remain; the number of passes grows with the logarithm of the longest chain. The minimum
    is combined before each shuffle, and the joins are sort-merge joins, so a node with very many
    links is split by adaptive execution and no table of nodes is gathered on the driver. No links give no rows; self-links and nulls are ignored.
    """
    stars = scratch.save(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
        .distinct()
    )
    seen = _signature(stars)
    while seen[0]:
        contracted = scratch.save(_small_star(_large_star(stars)).distinct())
        scratch.drop(stars)
        stars, before, seen = contracted, seen, _signature(contracted)
        if seen == before:
            break
    return stars


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(
        links.select(F.col("component").alias("node"), F.col("node").alias("component")))
    lowest = both.groupBy("node").agg(F.min("component").alias("low"))
    return (
        both.join(lowest.hint("merge"), "node").where("component > node")
        .select(F.col("component").alias("node"), F.least("low", "node").alias("component"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("node").agg(F.min("component").alias("low"))
    tied = links.join(lowest.hint("merge"), "node").where("component <> low").select(
        F.col("component").alias("node"), F.col("low").alias("component"))
    return tied.unionByName(lowest.select("node", F.col("low").alias("component")))


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(
        F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first())


def local_forest(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Smallest reachable position of each of ``size`` positions linked by left-right pairs."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new
