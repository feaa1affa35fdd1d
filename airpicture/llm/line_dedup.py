"""Drops lines that many documents share.

Two Bloom filters over all texts tell lines that were seen once from lines
that were seen again. Only lines that the second filter suspects are shuffled,
as digests, to count their documents exactly and to choose the one that keeps
them. Documents without a suspected line never leave their task.

A filter error only adds a line to the exact count, so results do not depend
on the size of the filters. They grow with the corpus up to ``max_filter_bits``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpicture.llm.batches import column, map_texts, read_table, stored

HASHES = 3
CHUNK_BYTES = 1 << 16


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: outer white space and the case of A to Z do not count."""
    return line.strip(b" \t\n\v\f\r").lower()


def long_keys(text: bytes, min_chars: int) -> Iterator[tuple[int, bytes]]:
    """Number and key of every line whose key has ``min_chars`` code points or more."""
    for number, line in enumerate(text.split(b"\n")):
        if len(line) >= min_chars:
            key = line_key(line)
            if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode("utf-8", "replace")) >= min_chars):
                yield number, key


class Bits:
    """A Bloom filter over 64-bit hashes."""

    def __init__(self, bits: int, data: bytes | None = None):
        self.mask = np.uint64(bits - 1)
        self.data = np.zeros(bits // 8, np.uint8) if data is None else np.frombuffer(data, np.uint8)

    def _places(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        step = (hashes >> np.uint64(32)) | np.uint64(1)
        for i in range(HASHES):
            at = (hashes + np.uint64(i) * step) & self.mask
            yield (at >> np.uint64(3)).astype(np.int64), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        for byte, bit in self._places(hashes):
            np.bitwise_or.at(self.data, byte, bit)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for byte, bit in self._places(hashes):
            found &= (self.data[byte] & bit) != 0
        return found


def seen_again(docs: DataFrame, min_chars: int, bits: int, text: str = "text") -> bytes:
    """The filter of line hashes that occur in two documents or more; none is missed.

    Each task fills both filters from its own texts. They are merged piece by
    piece: what two tasks have seen once has been seen twice.
    """
    def fill(batches):
        once, twice, waiting = Bits(bits), Bits(bits), []

        def flush():
            hashes, n = np.unique(np.array(waiting, np.uint64), return_counts=True)
            twice.add(hashes[(n > 1) | once.has(hashes)])
            once.add(hashes)
            waiting.clear()

        for batch in batches:
            for value in batch.column(0).cast(pa.binary()).to_pylist():
                waiting.extend({xxhash.xxh3_64_intdigest(key) for _, key in long_keys(value or b"", min_chars)})
                if len(waiting) > 1 << 20:
                    flush()
        flush()
        for at in range(0, bits // 8, CHUNK_BYTES):
            piece = once.data[at:at + CHUNK_BYTES]
            if piece.any():
                yield pa.RecordBatch.from_pydict({
                    "piece": pa.array([at], pa.int64()), "once": [zlib.compress(piece.tobytes(), 1)],
                    "twice": [zlib.compress(twice.data[at:at + CHUNK_BYTES].tobytes(), 1)]})

    def merge(batches):
        at = once = twice = None

        def result():
            return pa.RecordBatch.from_pydict({"piece": pa.array([at], pa.int64()), "twice": [zlib.compress(twice.tobytes(), 1)]})

        for batch in batches:
            for row in batch.to_pylist():
                a, b = (np.frombuffer(zlib.decompress(row[name]), np.uint8) for name in ("once", "twice"))
                if row["piece"] == at:
                    once, twice = once | a, twice | b | (once & a)
                else:
                    if at is not None:
                        yield result()
                    at, once, twice = row["piece"], a, b
        if at is not None:
            yield result()

    filled = docs.select(column(text).cast("binary")).mapInArrow(fill, "piece long, once binary, twice binary")
    merged = filled.repartition("piece").sortWithinPartitions("piece").mapInArrow(merge, "piece long, twice binary")
    whole = bytearray(bits // 8)
    for row in merged.toLocalIterator():
        piece = zlib.decompress(row.twice)
        whole[row.piece:row.piece + len(piece)] = piece
    return bytes(whole)


def filter_bits(docs: DataFrame, min_chars: int, most: int, text: str = "text") -> int:
    """Eight bits for every line that can be long enough, rounded up to a power of two, at most ``most``."""
    body = column(text)
    size = F.octet_length(body)
    lines = size - F.octet_length(F.replace(body, F.lit("\n"), F.lit(""))) + 1
    n = docs.agg(F.sum(F.least(lines, F.ceil(size / min_chars)))).first()[0] or 0
    return min(most, 1 << max(16, (8 * int(n)).bit_length()))


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, key: str = "doc_id", text: str = "text",
                      max_filter_bits: int = 1 << 29) -> DataFrame:
    """Remove long lines that ``min_docs`` documents or more contain from all of them but the last.

    Lines are compared by :func:`line_key`. The document with the largest
    ``key`` keeps all its copies of a line. Adds ``n_lines`` (before) and
    ``n_dropped``; columns of these names are replaced, all others stay.

    Null and empty texts have one empty line and stay as they are. Every row
    counts as a document: of rows repeated in full, all copies keep or lose a
    line alike. A null key is smaller than any other; rows without a key keep
    lines that only such rows have. Texts of any length are handled whole; a
    task holds the lines of up to 512 texts at a time.
    """
    bits = filter_bits(docs, min_chars, max_filter_bits, text)
    shared = docs.sparkSession.sparkContext.broadcast(seen_again(docs, min_chars, bits, text))

    def start():
        again = Bits(bits, shared.value)

        def compute(texts):
            keys = [list(long_keys(t or b"", min_chars)) for t in texts]
            hashes = np.array([xxhash.xxh3_64_intdigest(k) for found in keys for _, k in found], np.uint64)
            suspected = iter(again.has(hashes).tolist())
            out = []
            for found in keys:
                met, lines = set(), []
                for number, k in found:
                    if next(suspected):
                        lines.append({"line": number, "digest": sha256(k).digest(), "first": k not in met})
                        met.add(k)
                out.append(lines)
            return [[(t or b"").count(b"\n") + 1 for t in texts], out]

        return compute

    kept = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    marked = map_texts(docs.select(*map(column, kept)), start, "n_lines long, suspects array<struct<line: int, digest: binary, first: boolean>>",
                       text, None, 256)
    clean = marked.where(F.size("suspects") == 0).select("row", "n_lines", F.lit(0).cast("long").alias("n_dropped"))
    suspects = stored(marked.where(F.size("suspects") > 0).withColumn("number", F.monotonically_increasing_id()), "suspected-lines")

    lines = suspects.select("number", F.col("row").getField(key).alias("key"), F.inline("suspects"))
    repeated = lines.where("first").groupBy("digest").agg(F.count("*").alias("n"), F.max("key").alias("keeper")).where(
        F.col("n") >= min_docs).drop("n")
    lost = lines.join(repeated, "digest").where(~F.col("key").eqNullSafe(F.col("keeper"))).groupBy("number").agg(
        F.collect_list("line").alias("lost"))

    def cut(batches):
        for batch in batches:
            texts = []
            for value, numbers in zip(batch.column("text").to_pylist(), batch.column("lost").to_pylist(), strict=True):
                gone = set(numbers or ())
                texts.append("\n".join(x for i, x in enumerate(value.split("\n")) if i not in gone) if gone else value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("n_lines"), batch.column("n_dropped"), pa.array(texts, pa.string())],
                ["row", "n_lines", "n_dropped", "text"])

    body = F.col("row").getField(text)
    changed = suspects.join(lost, "number", "left").select(
        F.col("row").dropFields(f"`{text}`").alias("row") if len(kept) > 1 else F.struct(F.lit(0).alias("none")).alias("row"),
        "n_lines", F.coalesce(F.size("lost"), F.lit(0)).cast("long").alias("n_dropped"), body.alias("text"), "lost")
    changed = changed.mapInArrow(cut, changed.drop("lost").schema)
    fields = lambda replaced: [(replaced if c == text else F.col("row").getField(c)).alias(c) for c in kept]
    return clean.select(*fields(body), "n_lines", "n_dropped").unionByName(
        changed.select(*fields(F.col("text")), "n_lines", "n_dropped"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's lines before and after shared ones are dropped, with a digest of what stays."""
    cleaned = drop_shared_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped",
                          F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
