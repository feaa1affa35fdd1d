"""Shared beginnings of conversations, as a trie of turns.

Every turn becomes a 16-byte id and every conversation the ids of its turns in a
row. Tasks take neighbouring ranges of these byte strings and keep them in an
adaptive radix tree: nodes grow through four layouts, and bytes without a branch
are stored once as a path. Walking the tree gives a node wherever a turn ends;
other byte depths give none.

A node can only be spread over several tasks if it begins the first or the last
conversation of a task. The parts of these few nodes are put together at the end.
"""

from __future__ import annotations

from hashlib import sha256
from os.path import commonprefix

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from airpicture.llm.batches import column, stored

WIDTH = 16
NO_MEMBERS = sha256(b"").hexdigest()


class Node:
    """A radix-tree node: a path of bytes without branches, then up to 256 children by their next byte.

    Up to 4 and up to 16 children lie beside a sorted row of their bytes, up to
    48 behind an index of all bytes, more in a slot for each byte.
    """

    __slots__ = ("path", "value", "layout", "index", "slots")

    def __init__(self, path: bytes, value=None):
        self.path, self.value, self.layout, self.index, self.slots = path, value, 4, bytearray(), []

    def child(self, byte: int) -> Node | None:
        if self.layout == 256:
            return self.slots[byte]
        if self.layout == 48:
            return self.slots[self.index[byte] - 1] if self.index[byte] else None
        at = self.index.find(byte)
        return self.slots[at] if at >= 0 else None

    def add(self, byte: int, child: Node) -> None:
        if len(self.slots) == self.layout < 256:
            self._grow()
        if self.layout == 256:
            self.slots[byte] = child
        elif self.layout == 48:
            self.slots.append(child)
            self.index[byte] = len(self.slots)
        else:
            at = sum(b < byte for b in self.index)
            self.index.insert(at, byte)
            self.slots.insert(at, child)

    def _grow(self) -> None:
        if self.layout == 4:
            self.layout = 16
        elif self.layout == 16:
            index = bytearray(256)
            for at, byte in enumerate(self.index):
                index[byte] = at + 1
            self.layout, self.index = 48, index
        else:
            self.layout, self.slots = 256, [self.slots[at - 1] if at else None for at in self.index]

    def children(self) -> list[Node]:
        if self.layout == 48:
            return [self.slots[at - 1] for at in self.index if at]
        return [child for child in self.slots if child is not None]


def insert(root: Node, key: bytes, value) -> None:
    node, at = root, 0
    while True:
        if not key.startswith(node.path, at):
            same = len(commonprefix([node.path, key[at:at + len(node.path)]]))
            lower = Node(node.path[same + 1:], node.value)
            lower.layout, lower.index, lower.slots = node.layout, node.index, node.slots
            byte = node.path[same]
            node.path, node.value, node.layout, node.index, node.slots = node.path[:same], None, 4, bytearray(), []
            node.add(byte, lower)
        at += len(node.path)
        if at == len(key):
            node.value = value
            return
        below = node.child(key[at])
        if below is None:
            node.add(key[at], Node(key[at + 1:], value))
            return
        node, at = below, at + 1


def way(root: Node, key: bytes) -> list[Node]:
    """The tree's nodes from the root to ``key``."""
    nodes, at = [root], len(root.path)
    while at < len(key):
        nodes.append(nodes[-1].child(key[at]))
        at += 1 + len(nodes[-1].path)
    return nodes


class Part:
    """What is known of one trie node: members, and totals of the subtrees below it."""

    __slots__ = ("n", "first", "children", "leaves", "saved", "ends", "chars", "rows")

    def __init__(self):
        self.n, self.first, self.children, self.leaves, self.saved = 0, None, 0, 0, 0
        self.ends, self.chars, self.rows = None, 0, []

    def include(self, n, first, children, leaves, saved, ends=None) -> None:
        self.n += n
        if first is not None:
            self.first = first if self.first is None else min(self.first, first)
        self.children += children
        self.leaves += leaves
        self.saved += saved
        self.ends = ends or self.ends

    def close(self, depth: int) -> list:
        """The finished node: members, smallest member, depth, children, leaves, saved tokens, digest of those that end here."""
        return [self.first, depth, None, self.n, self.children, self.leaves or 1,
                self.saved + (self.n - 1) * self.chars, self.ends or NO_MEMBERS]


def trie_nodes(keys: list[tuple[bytes, list[int], int, object, str]], task: int) -> tuple[list[list], list[dict]]:
    """Nodes of a range of distinct keys, and the unfinished nodes along its first and last key.

    A key comes with the code points of its turns, the number of conversations,
    the smallest of them and the digest of all. The last entry of a node names
    the unfinished edge its parent lies on, if any.
    """
    root = Node(b"")
    for key, chars, n, first, ends in keys:
        insert(root, key, (chars, n, first, ends))
    ends_of_range = min(k[0] for k in keys), max(k[0] for k in keys)
    edges = [{"edge": 2 * task + side, "key": key, "parts": [None] * (len(key) // WIDTH + 1)}
             for side, key in enumerate(ends_of_range)]
    open_on = {id(node): edge for edge in reversed(edges) for node in way(root, edge["key"])}
    rows, results, stack = [], [], [(root, -1, 0, False)]
    while stack:
        node, above, end, done = stack.pop()
        if not done:
            stack.append((node, above, end, True))
            stack.extend((child, end, end + 1 + len(child.path), False) for child in node.children())
            continue
        part, chars = Part(), None
        for _ in node.children():
            below, chars = results.pop()
            part.include(below.n, below.first, below.children, below.leaves, below.saved)
            part.rows += below.rows
        if node.value:
            own, n, first, ends = node.value
            part.include(n, first, 0, 0, 0, ends)
            chars = own if chars is None else chars
        edge = open_on.get(id(node))
        for depth in range(end // WIDTH, above // WIDTH, -1):
            part.chars = chars[depth - 1] if depth else 0
            if edge:
                for row in part.rows:
                    row[-1] = edge["edge"]
                edge["parts"][depth] = [part.n, part.first, part.children, part.leaves, part.saved, part.ends, part.chars]
                part = Part()
            else:
                row = [*part.close(depth), None]
                for below in part.rows:
                    below[2] = row[0]
                rows.append(row)
                up = Part()
                up.include(part.n, part.first, 1, row[5], row[6])
                up.rows = [row]
                part = up
        results.append((part, chars))
    return rows, edges


def joined_edges(edges: list[dict]) -> tuple[list[list], dict[tuple[int, int], object]]:
    """Finish the nodes that lie on edges, and say for each edge and depth which conversation names the node."""
    known, parts, parents, at_edge = {}, [], [], {}
    for edge in edges:
        at = None
        for depth, found in enumerate(edge["parts"]):
            step = (at, edge["key"][(depth - 1) * WIDTH:depth * WIDTH] if depth else b"")
            if step not in known:
                known[step] = len(parts)
                parts.append(Part())
                parents.append((at, depth))
            at = known[step]
            at_edge[edge["edge"], depth] = at
            if found:
                parts[at].include(*found[:6])
                parts[at].chars = found[6]
    rows = [None] * len(parts)
    for at in range(len(parts) - 1, -1, -1):  # parents come before children
        up, depth = parents[at]
        row = rows[at] = parts[at].close(depth)
        if up is not None:
            parts[up].include(row[3], row[0], 1, row[5], row[6])
    for at, (up, _) in enumerate(parents):
        rows[at][2] = None if up is None else rows[up][0]
    return rows, {place: rows[at][0] for place, at in at_edge.items()}


def prefix_nodes(turns: DataFrame, conversation: str = "conv_id", place: str = "turn", role: str = "role",
                 text: str = "text", task_turns: int = 500_000) -> DataFrame:
    """One row for every distinct beginning of a conversation, from the empty one on.

    ``conv_id`` is the smallest conversation that begins so and ``parent_conv_id``
    that of the beginning one turn shorter. ``n_convs`` counts the conversations,
    ``n_children`` the next turns, ``n_leaves`` the ends below (a leaf is its own)
    and ``saved_tokens`` the code points in and below the node that need not be
    processed again when shared turns are cached. ``ends_sha256`` digests the
    ids of the conversations that end here, ascending and joined by commas.

    Turns are equal if role and text are; null counts as empty. Turns at the
    same place are ordered by role and text, and repeated rows are repeated
    turns. A row with a null place adds no turn, only its conversation, which may
    have none. Rows without a conversation are left out; no rows give no nodes.
    Other columns are ignored. Of a conversation, however long, a task holds 16
    bytes and a count for each turn, not the texts.
    """
    conv = turns.schema[conversation].dataType.simpleString()
    speaker, body = (F.coalesce(column(c).cast("string"), F.lit("")) for c in (role, text))
    turn = F.substring(F.sha2(F.concat(F.octet_length(speaker).cast("string"), F.lit(":"), speaker, body).cast("binary"), 256), 1, 2 * WIDTH)
    item = F.struct(column(place).alias("place"), speaker.alias("role"), turn.alias("turn"), F.char_length(body).alias("chars"))
    listed = turns.where(column(conversation).isNotNull()).groupBy(column(conversation).alias("conv")).agg(
        F.sort_array(F.collect_list(F.when(column(place).isNotNull(), item))).alias("turns"))
    sequences = listed.select("conv", F.unhex(F.array_join("turns.turn", "")).alias("key"), F.col("turns.chars").alias("chars"))

    fields = pa.schema([("key", pa.binary()), ("chars", pa.list_(pa.int32())), ("n", pa.int64()),
                        ("first", to_arrow_type(turns.schema[conversation].dataType)), ("ends", pa.string())])

    def count(batches):
        current = ids = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current and row["key"] == current["key"]:
                    ids.update(f",{row['conv']}".encode())
                    current["n"] += 1
                    continue
                if current:
                    done.append({**current, "ends": ids.hexdigest()})
                ids = sha256(str(row["conv"]).encode())
                current = {"key": row["key"], "chars": row["chars"], "n": 1, "first": row["conv"]}
            yield pa.RecordBatch.from_pylist(done, fields)
        if current:
            yield pa.RecordBatch.from_pylist([{**current, "ends": ids.hexdigest()}], fields)

    distinct = stored(sequences.repartition("key").sortWithinPartitions("key", "conv").mapInArrow(
        count, f"key binary, chars array<int>, n long, first {conv}, ends string"), "distinct-conversations")
    total = distinct.agg(F.sum(F.size("chars") + 1)).first()[0] or 0

    node = (f"conv_id {conv}, depth long, parent_conv_id {conv}, n_convs long, n_children long, n_leaves long, "
            "saved_tokens long, ends_sha256 string")
    part = f"struct<n: long, first: {conv}, children: long, leaves: long, saved: long, ends: string, chars: long>"
    names = [f.split()[0] for f in node.split(", ")]
    part_names = ["n", "first", "children", "leaves", "saved", "ends", "chars"]

    def build(frames):
        keys = [(row.key, row.chars.tolist(), row.n, row.first, row.ends) for frame in frames for row in frame.itertuples(index=False)]
        if not keys:
            return
        rows, edges = trie_nodes(keys, TaskContext.get().partitionId())
        for at in range(0, len(rows), 10_000):
            frame = pd.DataFrame(rows[at:at + 10_000], columns=[*names, "edge"], dtype=object)
            yield frame.assign(key=None, parts=None)
        for edge in edges:
            parts = [p and dict(zip(part_names, p, strict=True)) for p in edge["parts"]]
            yield pd.DataFrame([[None] * len(names) + [edge["edge"], edge["key"], parts]], columns=[*names, "edge", "key", "parts"], dtype=object)

    def join(frames):
        edges = [{"edge": row.edge, "key": row.key, "parts": [p and [p[n] for n in part_names] for p in row.parts]}
                 for frame in frames for row in frame.itertuples(index=False)]
        if not edges:
            return
        rows, named = joined_edges(edges)
        yield pd.DataFrame(rows, columns=names, dtype=object).assign(edge=None)
        yield pd.DataFrame([[conv, depth] + [None] * (len(names) - 2) + [edge] for (edge, depth), conv in named.items()],
                           columns=[*names, "edge"], dtype=object)

    ranges = distinct.repartitionByRange(max(1, -(-total // task_turns)), "key")
    found = stored(ranges.mapInPandas(build, f"{node}, edge long, key binary, parts array<{part}>"), "prefix-nodes")
    edges = found.where("key is not null").select("edge", "key", "parts").repartition(1)
    ends = stored(edges.mapInPandas(join, f"{node}, edge long"), "prefix-edges")
    inner = found.where("key is null")
    parents = ends.where("edge is not null").select("edge", (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent"))
    below = inner.where("edge is not null").join(parents, ["edge", "depth"]).withColumn("parent_conv_id", F.col("parent"))
    return (inner.where("edge is null").select(*names).unionByName(below.select(*names))
            .unionByName(ends.where("edge is null").select(*names)))
