"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are the leaves of one tree per group; the groups' roots are the leaves of
one more tree. Trees are worked off by time-forward processing: nodes have
labels that rise from children to parents, and a priority queue ordered by label
hands every node the digests sent to it by the time its turn comes. A reversed
sweep hands each child what its parent knows of the way to the root, until every
leaf holds its proof.

A task sweeps a block of up to 4,096 neighbouring nodes. What blocks send to nodes
further up or down travels between tasks as rows sorted by Spark's shuffle, so no
task or queue holds more than one block, however large a group is.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from airpicture.llm.batches import column, stored

BLOCK_LEVELS = 12
NODE = "tree string, place long, digest string, height int"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of the fields in order: ``-`` for null, else byte count, colon and value."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in text]).cast("binary"), 256)


def digest_of(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def sweep(leaves: list[str], levels: int) -> list[tuple[int, int, str, list[str]]]:
    """All nodes of ``levels`` levels over a block's leaves, in label order: level, place, digest, children.

    Every two neighbours have one parent; a last one without a neighbour has its own.
    A label is the end of the node's range of leaves, then its level.
    """
    nodes, queue = [], []

    def visit(level, place, digest, children):
        nodes.append((level, place, digest, children))
        if level < levels:
            heappush(queue, ((place // 2 + 1) << (level + 1), level + 1, place, digest))

    def deliver(until):
        while queue and queue[0][0] <= until:
            end, level, child, digest = heappop(queue)
            children = [digest]
            if queue and queue[0][:2] == (end, level):
                children.append(heappop(queue)[3])
            visit(level, child // 2, digest_of(children), children)

    for place, leaf in enumerate(leaves):
        deliver(place)
        visit(0, place, leaf, [])
    deliver(2 << max(levels, len(leaves).bit_length()))
    return nodes


def sweep_back(nodes: list[tuple[int, int, str, list[str]]], above: list[str]) -> list[list[str]]:
    """The proof of every leaf, in order: its sibling at each level of the block, then ``above``."""
    level, place, _, _ = nodes[-1]
    queue, proofs = [(-((place + 1) << level), -level, above)], []
    for level, place, _, children in reversed(nodes):
        proof = heappop(queue)[2]
        if level == 0:
            proofs.append(proof)
        for side in range(len(children)):
            sibling = "-" if len(children) == 1 else ("R" + children[1] if side == 0 else "L" + children[0])
            child = 2 * place + side
            heappush(queue, (-((child + 1) << (level - 1)), 1 - level, [sibling, *proof]))
    return proofs[::-1]


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    def up(digest, step):
        sibling = F.substring(step, 2, 64)
        return F.sha2(F.when(step.startswith("L"), F.concat(sibling, digest)).otherwise(F.concat(digest, sibling)).cast("binary"), 256)
    return F.aggregate(proof, leaf, up)


def siblings(proof: Column) -> Column:
    """The digests of a proof from leaf to root, as one text."""
    return F.array_join(F.transform(proof, lambda step: F.substring(step, 2, 64)), "")


def _placed(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Number the rows of each ``tree`` from 0 as ``place`` and add the ``height`` of the tree.

    Rows are sorted over all partitions; only a count per tree and partition is gathered.
    """
    ids = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn(
        "id", F.monotonically_increasing_id()), name).withColumn("part", F.shiftright("id", 33))
    parts = ids.groupBy("tree", "part").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum("n").over(tree)
    starts = parts.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                          F.when(total == 1, 0).otherwise(F.length(F.bin(total - 1))).alias("height"))
    return ids.join(starts, ["tree", "part"]).withColumn("place", F.col("id") + F.col("shift")).drop("id", "part", "shift")


def _tops(nodes: DataFrame, block_levels: int) -> DataFrame:
    """The top node of every block of ``nodes``."""
    def run(key, block):
        block = block.sort_by("place")
        height = block["height"][0].as_py()
        levels = min(height, block_levels)
        return pa.table({"tree": [key[0].as_py()], "place": pa.array([key[1].as_py()], pa.int64()),
                         "digest": [sweep(block["digest"].to_pylist(), levels)[-1][2]],
                         "height": pa.array([height - levels], pa.int32())})
    block = F.shiftright("place", block_levels).alias("block")
    return nodes.select("tree", block, "place", "digest", "height").groupBy("tree", "block").applyInArrow(run, NODE)


def _proofs(nodes: DataFrame, tops: DataFrame, block_levels: int) -> DataFrame:
    """Add to ``nodes`` their ``proof``, given the proofs of the tops of their blocks; ``roots`` comes from there too."""
    schema = StructType([*nodes.schema.fields, *_parse_datatype_string("proof array<string>, roots array<string>").fields])
    names = nodes.columns

    def run(block, top):
        block = block.sort_by("place")
        found = sweep(block["digest"].to_pylist(), min(block["height"][0].as_py(), block_levels))
        proofs = sweep_back(found, top["proof"][0].as_py())
        text = pa.list_(pa.string())
        return block.select(names).append_column("proof", pa.array(proofs, text)).append_column(
            "roots", pa.array([top["roots"][0].as_py()] * block.num_rows, text))

    return (nodes.withColumn("block", F.shiftright("place", block_levels)).groupBy("tree", "block")
            .cogroup(tops.select("tree", "place", "proof", "roots").groupBy("tree", "place")).applyInArrow(run, schema))


def _climb(leaves: DataFrame, block_levels: int) -> list[DataFrame]:
    """The leaves, the tops of their blocks, and so on up to the roots of all trees."""
    levels = [leaves]
    height = leaves.agg(F.max("height")).first()[0] or 0
    while height > 0:
        levels.append(stored(_tops(levels[-1], block_levels), "manifest-nodes"))
        height -= block_levels
    return levels


def prove_rows(rows: DataFrame, leaf: str = "leaf", group: str = "lang", key: str = "doc_id",
               block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add ``subroot`` (root of the row's group), ``root`` and ``proof`` to rows that have a digest ``leaf``.

    Leaves ascend by ``key`` within their group, groups by their UTF-8 bytes;
    nulls come first. Rows with equal keys are ordered by digest, so repeated
    rows are leaves of their own and the root depends on the rows alone. A group
    of one row has that row's digest as its root. No rows give no rows. A proof
    lists, from the leaf up, ``L`` or ``R`` with the sibling on that side, or ``-``
    where there is none. Columns named like the added ones are replaced. A task
    sweeps 2 to the power of ``block_levels`` leaves at once; the result does not depend on it.
    """
    kept = [c for c in rows.columns if c.lower() not in ("subroot", "root", "proof")]
    leaves = rows.select(
        F.struct(*[column(c).alias(c) for c in kept]).alias("row"), column(key).alias("key"), column(leaf).alias("digest"),
        F.coalesce(F.concat(F.lit("="), column(group).cast("string")), F.lit("")).alias("tree"))
    below = _climb(stored(_placed(leaves, ["key", "digest"], "manifest-leaves").drop("key"), "manifest-places"), block_levels)
    groups = below[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest").where(F.col("place") == 0)
    above = _climb(stored(_placed(groups, ["group"], "manifest-groups"), "manifest-group-places"), block_levels)
    none = F.array().cast("array<string>")
    found = above[-1].select("*", none.alias("proof"), F.array("digest").alias("roots"))
    for nodes in above[-2::-1]:
        found = _proofs(nodes, found, block_levels)
    found = stored(found.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "proof",
                                F.array_append("roots", F.col("digest")).alias("roots")), "manifest-group-proofs")
    if len(below) == 1:
        found = below[0].join(found.drop("place"), "tree")
    for nodes in below[-2::-1]:
        found = _proofs(nodes, found, block_levels)
    return found.select(*[F.col("row").getField(c).alias(c) for c in kept],
                        F.get("roots", F.lit(1)).alias("subroot"), F.get("roots", F.lit(0)).alias("root"), "proof")
