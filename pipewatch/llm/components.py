"""Connected groups of a large graph of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewatch.llm.blocks import Scratch


def merge_groups(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Joins groups along the links a[i] - b[i]; `label` holds each number's group as its smallest member."""
    while True:
        one, other = label[a], label[b]
        apart = one != other
        if not apart.any():
            return label
        np.minimum.at(label, np.maximum(one, other)[apart], np.minimum(one, other)[apart])
        while (label[label] != label).any():
            label = label[label]


def connected(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Links between longs `a` and `b`, as (node, label): nodes have equal labels where links connect them.

    Each round merges every node into the neighbour that a hash puts first, which at least halves
    long chains on average; rounds go on until no link is left. A label is one of the group's nodes.
    """
    edges = scratch.saved(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    labels = None
    turn = 0
    while not edges.isEmpty():
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        own, other = (F.struct(F.xxhash64(F.lit(turn), c).alias("place"), F.col(c).alias("node")) for c in "ab")
        merged = both.groupBy("a").agg(F.min(other).alias("near")).select(F.col("a").alias("node"), F.least(own, "near")["node"].alias("label"))
        merged = scratch.saved(merged)
        if labels is None:
            labels = merged
        else:
            step = merged.select(F.col("node").alias("label"), F.col("label").alias("next"))
            labels = scratch.saved(labels.join(step, "label", "left").select("node", F.coalesce("next", "label").alias("label")))
        to_a, to_b = (merged.select(F.col("node").alias(c), F.col("label").alias(f"new_{c}")) for c in "ab")
        moved = edges.join(to_a, "a").join(to_b, "b").where("new_a != new_b")
        edges = scratch.saved(moved.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct())
        turn += 1
    return labels if labels is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("label"))


def group_summary(nodes: DataFrame, linked: DataFrame, scratch: Scratch) -> DataFrame:
    """From distinct things and the links found among them: node, n_links and component.

    `nodes` has node, copies (rows that are this thing) and least (their smallest key). `linked` has
    node, links (rows that partners stand for) and root (a node of the same group), in one or more
    rows for each linked node. Copies of a thing link with each other.
    """
    groups = connected(linked.select(F.col("node").alias("a"), F.col("root").alias("b")), scratch)
    n_links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = nodes.join(n_links, "node", "left").join(groups, "node", "left").withColumn("label", F.coalesce("label", "node"))
    least = grouped.groupBy("label").agg(F.min("least").alias("component"))
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    return grouped.join(least, "label").select("node", n_links.alias("n_links"), "component")
