"""Connected components of an edge table, by repeated contraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.common import settle


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of `links` (a, b: long) with the smallest node it can reach.

    Returns (node, component).  Nodes that have no link to another node are
    absent.  Each round points every node at its smallest neighbour, follows
    the pointers twice and replaces the links by links between the nodes
    pointed at, so the table shrinks until none is left.  All steps are
    aggregations and joins; a hub with many links is summed before the shuffle.
    """
    links = settle(_proper(links.select("a", "b")), "links")
    rounds = []
    while not links.isEmpty():
        ends = links.union(links.select("b", "a"))
        nearest = settle(
            ends.groupBy(F.col("a").alias("node"))
            .agg(F.min("b").alias("other"))
            .select("node", F.least("node", "other").alias("parent")), "nearest")
        pointers = settle(_follow(_follow(nearest, nearest), nearest), "pointers")
        rounds.append(pointers)
        links = settle(_proper(_relabel(_relabel(links, pointers, "a"), pointers, "b")), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = reduce(_follow, rounds[1:], rounds[0])
    return labels.select("node", F.col("parent").alias("component"))


def _proper(links: DataFrame) -> DataFrame:
    """Each link once, the smaller end first; loops and null ends dropped."""
    return (links.where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _follow(labels: DataFrame, pointers: DataFrame) -> DataFrame:
    """Replace each parent by the node that `pointers` has for it, if any."""
    onward = pointers.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
    return labels.join(onward, "parent", "left").select("node", F.coalesce("next", "parent").alias("parent"))


def _relabel(links: DataFrame, pointers: DataFrame, end: str) -> DataFrame:
    other = "b" if end == "a" else "a"
    return (links.join(pointers.withColumnRenamed("node", end), end)
            .select(F.col("parent").alias(end), other))
