"""Packing token streams into fixed-length training sequences.

Each task packs its own documents online. A document longer than a window
fills whole windows first; what remains goes to the fill level that keeps the
sum of squared counts of partly filled windows smallest, so no level
accumulates windows that nothing fits. The windows still open at the end are
merged by cutting documents, and the last one is cut at powers of two, which
need no padding.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from airpicture.llm.batches import column, read_table
from airpicture.llm.pretokens import Cache, PreTokenizer, default_tokenizer


class Windows:
    """Partly filled windows by fill level. A piece is (key, start, ids as bytes, document tokens)."""

    def __init__(self, size: int, most_open: int = 2048):
        self.size, self.most_open = size, most_open
        self.count = np.zeros(size + 1, np.int64)  # entries 0 (new) and size (full) stay 0
        self.at_level: dict[int, list[list[tuple]]] = defaultdict(list)
        self.n_open = 0

    def level_for(self, length: int) -> int:
        """Level whose use adds least to the sum of squares; of equal ones the fullest."""
        last = self.size - length
        before = self.count[: last + 1]
        change = 2 * (self.count[length:] - before) + 2
        change[0] -= 1  # a new window leaves no level
        change[last] -= 1  # a full window joins none
        change[1:][before[1:] == 0] = np.iinfo(np.int64).max
        return last - int(np.argmin(change[::-1]))

    def place(self, piece: tuple) -> list[list[tuple]]:
        """Put one piece of at most a window; returns the windows this completes."""
        length = len(piece[2]) // 4
        level = self.level_for(length)
        window = self.at_level[level].pop() if level else []
        if level:
            self.count[level] -= 1
            self.n_open -= 1
        window.append(piece)
        if level + length == self.size:
            return [window]
        self.at_level[level + length].append(window)
        self.count[level + length] += 1
        self.n_open += 1
        return self.merge(last=False) if self.n_open > self.most_open else []

    def merge(self, last: bool = True) -> list[list[tuple]]:
        """Fill the fuller windows from the emptier ones, cutting pieces where needed."""
        windows = [(level, w) for level in sorted(self.at_level, reverse=True) for w in self.at_level[level]]
        self.at_level.clear()
        self.count[:] = 0
        self.n_open = 0
        done, current, free = [], [], self.size
        for _, window in windows:
            for key, start, ids, total in window:
                while ids:
                    part, ids = ids[: 4 * free], ids[4 * free :]
                    current.append((key, start, part, total))
                    start += len(part) // 4
                    free -= len(part) // 4
                    if not free:
                        done.append(current)
                        current, free = [], self.size
        if current and not last:
            self.at_level[self.size - free].append(current)
            self.count[self.size - free] = self.n_open = 1
        elif current:
            done += powers_of_two(current, self.size - free)
        return done


def powers_of_two(window: list[tuple], filled: int) -> list[list[tuple]]:
    """Cut one partly filled window into windows whose lengths are powers of two."""
    pieces, done = list(window), []
    while filled:
        free = 1 << (filled.bit_length() - 1)
        filled -= free
        current = []
        while free:
            key, start, ids, total = pieces.pop(0)
            part, rest = ids[: 4 * free], ids[4 * free :]
            current.append((key, start, part, total))
            free -= len(part) // 4
            if rest:
                pieces.insert(0, (key, start + len(part) // 4, rest, total))
        done.append(current)
    return done


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = 4096, end_id: int = 2,
                   text: str = "text", key: str = "doc_id") -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    One row per piece of a document: the key, ``start`` (the document's ids
    before it), ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Every document is its
    tokens and then ``end_id``, so null and empty texts have one token. Each
    id lies in exactly one piece. Every sequence is full or as long as a
    power of two. Sequences never span tasks, so a lost task is repacked
    alone.
    """
    path = tokenizer or default_tokenizer()
    spec = _parse_datatype_string(
        "start long, ids binary, doc_tokens long, sequence_id long, offset long")
    schema = StructType([StructField(key, docs.schema[key].dataType), *spec.fields])
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        cutter, windows = PreTokenizer(path), Windows(size)
        as_bytes = lambda ids: np.array(ids, "<u4").tobytes()
        known = Cache(lambda piece: as_bytes(cutter.encode_pretoken(piece)))
        state = {"next": None, "type": pa.int64()}

        def completed():
            for batch in batches:
                state["type"] = batch.column(0).type
                if batch.num_rows and state["next"] is None:
                    state["next"] = batch.column(2)[0].as_py() << 33
                for at in range(0, batch.num_rows, 256):
                    part = batch.slice(at, 256)
                    for name, value in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                        whole = (value or b"").decode("utf-8", "replace")
                        pieces = cutter.split(whole)
                        ids = as_bytes(cutter.encode(whole)) if pieces is None else b"".join(map(known.__getitem__, pieces))
                        ids += end
                        total = len(ids) // 4
                        full = total - total % size
                        for begin in range(0, full, size):
                            yield [(name, begin, ids[4 * begin : 4 * (begin + size)], total)]
                        if full < total:
                            yield from windows.place((name, full, ids[4 * full :], total))
            yield from windows.merge()

        source = completed()
        while group := list(islice(source, 256)):
            rows = []
            for window in group:
                offset = 0
                for name, begin, ids, total in window:
                    rows.append((name, begin, ids, total, state["next"], offset))
                    offset += len(ids) // 4
                state["next"] += 1
            types = [state["type"], pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], schema.fieldNames())

    source = docs.select(column(key).alias("key"), column(text).cast("binary").alias("text"),
                         F.spark_partition_id().cast("long").alias("part"))
    return source.mapInArrow(run, schema)


def packing_digest(packed: DataFrame) -> DataFrame:
    """Packed pieces with the checksum and length of their ids instead of the ids."""
    return packed.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of every document lands in 4,096-token training sequences."""
    return packing_digest(pack_documents(read_table(spark, tables_dir, "documents")))


def pack_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents; the pieces with their token ids."""
    return pack_documents(docs)
