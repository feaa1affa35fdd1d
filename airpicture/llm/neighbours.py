"""Approximate nearest neighbours by cosine: one navigable small-world graph per shard.

Vectors are dealt into shards of bounded size. Each shard's graph has layers
that thin out upwards; a search walks greedily from the top layer down and
keeps a beam of the best vectors met. Nodes are numbered so that a layer is a
prefix of the shard, and its links are one flat array. Blocks of queries go to
every shard and the shards' results are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airpicture.llm.batches import column, read_table, stored

LINKS = 16  # per node and layer; the lowest layer has twice as many


def _similar(vectors: np.ndarray, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Dot products of each query with its own row of nodes; -inf where a node is -1."""
    dots = np.matmul(vectors[nodes], queries[:, :, None])[:, :, 0]
    return np.where(nodes >= 0, dots, -np.inf)


def _top(nodes: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-scores, axis=1, kind="stable")[:, :most]
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)


def search_layer(vectors, links, queries, entry, beam: int, at_once: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The best ``beam`` nodes met from ``entry`` (queries x entries), best first, for all queries at the same time."""
    rows = np.arange(len(queries))[:, None]
    visited = np.zeros((len(queries), len(links) + 1), bool)  # the last column stands for node -1
    visited[:, -1] = visited[rows, entry] = True
    nodes = np.full((len(queries), beam), -1)
    nodes[:, : entry.shape[1]] = entry
    nodes, scores = _top(nodes, _similar(vectors, queries, nodes), beam)
    opened = nodes < 0
    active = np.arange(len(queries))
    while len(active):
        rank = np.argsort(opened[active], axis=1, kind="stable")[:, :at_once]
        new = ~np.take_along_axis(opened[active], rank, 1)
        active, rank, new = active[new[:, 0]], rank[new[:, 0]], new[new[:, 0]]
        if not len(active):
            break
        opened[active[:, None], rank] = True
        chosen = np.where(new, nodes[active[:, None], rank], -1)
        near = np.where((chosen >= 0)[:, :, None], links[chosen], -1).reshape(len(active), -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[visited[active[:, None], near]] = -1
        visited[active[:, None], near] = True
        all_nodes = np.concatenate([nodes[active], near], 1)
        all_scores = np.concatenate([scores[active], _similar(vectors, queries[active], near)], 1)
        order = np.argsort(-all_scores, axis=1, kind="stable")[:, :beam]
        nodes[active] = np.take_along_axis(all_nodes, order, 1)
        scores[active] = np.take_along_axis(all_scores, order, 1)
        flags = np.concatenate([opened[active], near < 0], 1)
        opened[active] = np.take_along_axis(flags, order, 1)
    return nodes, scores


def spread_links(vectors: np.ndarray, nodes: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Of each row's candidates (best first), up to ``most`` that lie nearer to the node than to one already taken."""
    among = np.matmul(vectors[nodes], vectors[nodes].transpose(0, 2, 1))
    taken = np.zeros(nodes.shape, bool)
    closest = np.full(nodes.shape, -np.inf)
    for i in range(nodes.shape[1]):
        take = (nodes[:, i] >= 0) & (closest[:, i] < scores[:, i]) & (taken.sum(1) < most)
        taken[:, i] = take
        closest[take] = np.maximum(closest[take], among[take, i])
    spare = (nodes >= 0) & ~taken  # free places go to the best of the rest
    priority = np.where(taken, 2, np.where(spare, 1, 0))
    order = np.argsort(-priority, axis=1, kind="stable")[:, :most]
    chosen = np.take_along_axis(np.where(priority > 0, nodes, -1), order, 1)
    return np.pad(chosen, ((0, 0), (0, most - chosen.shape[1])), constant_values=-1)


def build_layers(vectors: np.ndarray, beam: int = 64, block: int = 256) -> list[np.ndarray]:
    """Links of every layer, top first; layer arrays cover the first so many nodes."""
    sizes = [len(vectors)]
    while sizes[-1] > 4 * LINKS:
        sizes.append(sizes[-1] // LINKS)
    layers: list[np.ndarray] = []
    for depth, size in enumerate(reversed(sizes)):
        most = 2 * LINKS if depth == len(sizes) - 1 else LINKS
        links = np.full((size, most), -1)
        done = 0
        while done < size:
            new = np.arange(done, min(size, done + min(block, max(done, 4 * LINKS))))
            mutual = vectors[new] @ vectors[new].T
            np.fill_diagonal(mutual, -np.inf)
            nodes, scores = np.broadcast_to(new, mutual.shape), mutual
            if done:
                entry = descend(vectors, layers, vectors[new], done)
                met, their = search_layer(vectors, links[:done], vectors[new], entry, beam)
                nodes, scores = np.concatenate([met, nodes], 1), np.concatenate([their, scores], 1)
            nodes, scores = _top(np.where(np.isfinite(scores), nodes, -1), scores, beam)
            links[new] = spread_links(vectors, nodes, scores, most)
            link_back(vectors, links, new, most)
            done = int(new[-1]) + 1
        layers.append(links)
    return layers


def link_back(vectors: np.ndarray, links: np.ndarray, new: np.ndarray, most: int) -> None:
    """Add the reverse of the new nodes' links, choosing anew where a node has too many."""
    source, target = np.repeat(new, most), links[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    nodes, first, count = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, count)
    for at in range(0, len(nodes), 1024):
        part = slice(at, at + 1024)
        added = np.full((len(nodes[part]), int(count[part].max())), -1)
        inside = (target >= nodes[part][0]) & (target <= nodes[part][-1])
        added[np.searchsorted(nodes[part], target[inside]), place[inside]] = source[inside]
        held = np.sort(np.concatenate([links[nodes[part]], added], 1), axis=1)
        held[:, 1:][held[:, 1:] == held[:, :-1]] = -1
        candidates, scores = _top(held, _similar(vectors, vectors[nodes[part]], held), 3 * most)
        links[nodes[part]] = spread_links(vectors, candidates, scores, most)


def descend(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, limit: int) -> np.ndarray:
    """Entry nodes below ``limit`` for the next layer, found by walking the layers above."""
    entry = np.zeros((len(queries), 1), int)
    for links in layers:
        entry = search_layer(vectors, links, queries, entry, 4)[0]
    return np.where((entry >= 0) & (entry < limit), entry, 0)[:, :1] if layers else entry


def search(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int) -> np.ndarray:
    entry = descend(vectors, layers[:-1], queries, len(vectors))
    return search_layer(vectors, layers[-1], queries, entry, beam)[0]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def build_index(vectors: DataFrame, total: int, shard_rows: int = 8192) -> DataFrame:
    """One row per shard and vector length: ids, vectors, layer sizes and flat link arrays."""
    shards = max(1, -(-total // shard_rows))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        original = np.array(group["vector"].tolist(), np.float64)
        # Equal vectors are one node; a fixed shuffle decides which nodes reach the upper layers.
        distinct, node = np.unique(original, axis=0, return_inverse=True)
        order = np.random.default_rng(11).permutation(len(distinct))
        layers = build_layers(_unit(distinct[order]))
        ids, node = np.unique([group["id"].to_numpy(np.int64), np.argsort(order)[node.ravel()]], axis=1)  # repeated rows count once
        return pd.DataFrame({
            "shard": [group["shard"].iloc[0]], "size": [original.shape[1]], "ids": [ids.astype("<i8").tobytes()],
            "node": [node.astype("<i4").tobytes()], "vectors": [distinct[order].astype("<f8").tobytes()],
            "layers": [[x.astype("<i4").tobytes() for x in layers]], "lengths": [[len(x) for x in layers]]})

    return vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).groupBy(
        "shard", F.size("vector").alias("size")).applyInPandas(
        build, "shard int, size int, ids binary, node binary, vectors binary, layers array<binary>, lengths array<int>")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, beam: int = 128, shard_rows: int = 8192,
            query_rows: int = 512, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query's ``k`` nearest other vectors (``query_id``, ``rank``, ``key``, ``score``) by cosine.

    Scores are exact, in double precision on the original vectors; ties go to
    the smaller id. Vectors that are null, empty, zero or hold a null or
    non-finite component take no part. Only vectors of equal length meet.
    Repeated rows count once, among the queries and among the vectors.
    """
    wide = F.transform(column(vector), lambda x: x.cast("double"))
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = lambda df: df.select(column(key).cast("long").alias("id"), wide.alias("vector")).where(
        "id is not null and vector is not null").where(~F.exists("vector", bad)).where(F.exists("vector", lambda x: x != 0))
    base, asked = stored(usable(vectors), "vectors"), stored(usable(queries).distinct(), "queries")
    total = base.count()
    index = stored(build_index(base, total, shard_rows), "graph-index")
    blocks = (asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(max(1, -(-asked.count() // query_rows)))))
              .groupBy("block", F.size("vector").alias("size"))
              .agg(F.collect_list("id").alias("query_ids"), F.flatten(F.collect_list("vector")).alias("query_vectors")))
    # The stated queries meet every shard, block by block.
    everywhere = blocks.select("size", "query_ids", "query_vectors", F.explode(
        F.sequence(F.lit(0), F.lit(max(1, -(-total // shard_rows)) - 1))).alias("shard"))

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                yield search_shard({n: batch.column(i)[row] for i, n in enumerate(batch.schema.names)}, k, beam)

    # Queries times shards outgrow the driver, however small the table of queries looks, so they are never broadcast.
    found = everywhere.join(index.hint("merge"), ["shard", "size"]).mapInArrow(run, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score")


def search_shard(row: dict, k: int, beam: int) -> pa.RecordBatch:
    """The ``k`` nearest of one shard for one block of queries."""
    size = row["size"].as_py()
    distinct = np.frombuffer(row["vectors"].as_py(), "<f8").reshape(-1, size)
    layers = [np.frombuffer(x, "<i4").reshape(n, -1).astype(np.int64)
              for x, n in zip(row["layers"].as_py(), row["lengths"].as_py(), strict=True)]
    ids, node = np.frombuffer(row["ids"].as_py(), "<i8"), np.frombuffer(row["node"].as_py(), "<i4")
    by_node = np.argsort(node, kind="stable")  # ids of a node stay in rising order
    starts = np.searchsorted(node[by_node], np.arange(len(distinct) + 1))
    query_ids = row["query_ids"].values.to_numpy()
    queries = row["query_vectors"].values.to_numpy().reshape(-1, size)
    met = search(_unit(distinct), layers, _unit(queries), max(beam, k + 1))
    out = [], [], []
    lengths = np.linalg.norm(distinct, axis=1)
    for query, vector, nodes in zip(query_ids.tolist(), queries, met, strict=True):
        nodes = nodes[nodes >= 0]
        scores = distinct[nodes] @ vector / (lengths[nodes] * np.linalg.norm(vector))
        near = sorted((-s, i) for s, n in zip(scores.tolist(), nodes.tolist(), strict=True)
                      for i in ids[by_node[starts[n] : min(starts[n + 1], starts[n] + k + 1)]].tolist() if i != query)[:k]
        for column_, values in zip(out, ([query] * len(near), [i for _, i in near], [-s for s, _ in near]), strict=True):
            column_.extend(values)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(out, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "id", "score"])


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
