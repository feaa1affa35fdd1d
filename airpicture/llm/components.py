"""Connected components: inside one array, and over a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpicture.llm.batches import stored


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the trees of ``left[i]`` and ``right[i]``; every member points at its tree's smallest position."""
    while True:
        a, b = roots[left], roots[right]
        apart = a != b
        if not apart.any():
            return roots
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = roots[roots]
            if np.array_equal(up, roots):
                break
            roots = up


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links`` (``a``, ``b``: long).

    Every round points each node at the neighbour (or itself) whose hash is
    smallest, then contracts the links to what their ends point at, until no
    link between different nodes is left. Hash order keeps the number of
    rounds logarithmic even for long chains of consecutive ids. Each round's
    tables are written to the shared folder.
    """
    nodes = None
    while True:
        both = links.select("a", "b").union(links.select("b", "a"))
        ranked = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("id"))
        step = both.groupBy("a").agg(F.min(ranked("b")).alias("to"))
        step = stored(step.select(F.col("a").alias("node"), F.least("to", ranked("a"))["id"].alias("to")), "step")
        if nodes is None:
            nodes = step.withColumnRenamed("to", "component")
        else:
            nodes = nodes.join(step.withColumnRenamed("node", "component"), "component", "left").select(
                "node", F.coalesce("to", "component").alias("component"))
        end = lambda side: step.select(F.col("node").alias(side), F.col("to").alias(f"{side}_to"))
        links = stored(links.join(end("a"), "a").join(end("b"), "b").where("a_to != b_to")
                       .select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).distinct(), "links")
        if links.isEmpty():
            return nodes
