"""Near-duplicate documents by SimHash fingerprints within a Hamming radius.

Two fingerprints at most ``radius`` bits apart agree on at least one of
``radius + 1`` bit blocks, so comparing only fingerprints that share a block
loses no pair. Inside such a bucket the bits are stored as planes (one bit of
64 fingerprints per machine word) and many distances are counted at once.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpicture.llm.batches import map_texts, read_table, stored
from airpicture.llm.components import components, merge_roots

BITS = 64


def fingerprint(text: bytes | None, shingle_words: int = 4, seed: int = 42) -> int:
    """SimHash of the text's word shingles; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words)) - 1
    hashes = np.array([xxh64_intdigest(joined[a:b], seed)
                       for a, b in zip(starts[: len(words) - span].tolist(), ends[span:].tolist(), strict=True)], "<u8")
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Row b holds bit b of every fingerprint, 64 fingerprints to a word."""
    padded = np.zeros(-(-len(prints) // 64) * 64, "<u8")
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


def near_pairs(prints: np.ndarray, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (query, fingerprint) of all pairs at most ``radius`` bits apart.

    Distances are counted in carry-save form: one bitwise counter digit per
    array, so each operation advances 64 distances. Words whose 64 distances
    all exceed the radius are dropped from the rest of the planes.
    """
    planes = bit_planes(prints)
    digits = (radius + 1).bit_length()
    words = planes.shape[1]
    query, word = (x.ravel() for x in np.indices((len(queries), words)))
    counter = [np.full(len(query), 0, "<u8") for _ in range(digits)]
    # Counting up from the top digit's value less radius + 1 makes its overflow mean "beyond the radius".
    for d in range(digits):
        if ((1 << digits) - radius - 1) >> d & 1:
            counter[d][:] = ~np.uint64(0)
    beyond = np.zeros(len(query), "<u8")
    flips = [np.where(queries >> np.uint64(b) & np.uint64(1), ~np.uint64(0), np.uint64(0)) for b in range(BITS)]
    for b in range(BITS):
        carry = planes[b][word] ^ flips[b][query]
        for d in range(digits):
            counter[d], carry = counter[d] ^ carry, counter[d] & carry
        beyond |= carry
        if b % 8 == 7:
            live = beyond != ~np.uint64(0)
            if not live.all():
                query, word, beyond = query[live], word[live], beyond[live]
                counter = [c[live] for c in counter]
            if not len(query):
                break
    hits = np.unpackbits((~beyond).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    row, bit = np.nonzero(hits)
    found = 64 * word[row] + bit
    inside = found < len(prints)
    return query[row][inside], found[inside]


def bucket_links(prints: np.ndarray, radius: int, block: int = 256) -> np.ndarray:
    """For each fingerprint of a bucket, the position of the first one linked to it by a chain."""
    roots = np.arange(len(prints))
    for at in range(0, len(prints), block):
        left, right = near_pairs(prints, prints[at : at + block], radius)
        roots = merge_roots(roots, left + at, right)
    return roots


def key_blocks(n: int, radius: int, bucket: int) -> tuple[list[tuple[int, ...]], list[tuple[int, int]], int]:
    """Which bit blocks make up the bucket keys for ``n`` distinct fingerprints.

    The bits are cut into ``radius + shared`` blocks; any pair within the
    radius agrees on at least ``shared`` whole blocks. More blocks are shared
    as ``n`` grows, so buckets stay near ``bucket`` rows; leading bits of each
    block suffice while ``n`` is small.
    """
    shared = 1
    while shared < 8 and n / 2 ** (BITS * shared / (radius + shared)) > bucket:
        shared += 1
    total = radius + shared
    cuts = [BITS * i // total for i in range(total + 1)]
    blocks = [(a, b - a) for a, b in zip(cuts, cuts[1:])]
    wanted = max(1, int(np.ceil(np.log2(max(n, 2) / bucket) / shared))) if n > bucket else 0
    return list(combinations(range(total), shared))[: None if wanted else 1], blocks, wanted


def linked_fingerprints(prints: DataFrame, n: int, radius: int = 4, bucket: int = 512,
                        largest: int = 8192) -> DataFrame:
    """Links (``a``, ``b``) that connect every chain of distinct fingerprints within the radius.

    Each bucket returns one link per member to the first member of its chain
    rather than all pairs. A bucket of more than ``largest`` fingerprints is
    cut into chunks, and every two chunks meet in a task of their own.
    """
    tables, blocks, wanted = key_blocks(n, radius, bucket)
    key = lambda i: F.shiftrightunsigned("fp", blocks[i][0]).bitwiseAND(F.lit((1 << min(wanted, blocks[i][1])) - 1))
    keys = F.array(*[F.struct(F.lit(t).alias("t"), F.xxhash64(F.lit(t), *map(key, blocks_)).alias("k"))
                     for t, blocks_ in enumerate(tables)])
    keyed = prints.select("fp", F.explode(keys).alias("bucket"))
    large = (keyed.groupBy("bucket").count().where(F.col("count") > largest)
             .select("bucket", F.ceil(F.col("count") / largest).cast("int").alias("chunks")))
    own = F.pmod(F.xxhash64("fp"), F.col("chunks")).cast("int")
    meetings = F.when(F.col("chunks").isNull(), F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("chunks") - 1),
                    lambda c: F.struct(F.least(own, c).alias("i"), F.greatest(own, c).alias("j"))))
    dealt = keyed.join(large, "bucket", "left").select("fp", "bucket", F.explode(meetings).alias("meeting"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(group["fp"].to_numpy(np.int64)).view(np.uint64)
        roots = bucket_links(values, radius)
        moved = np.flatnonzero(roots != np.arange(len(values)))
        return pd.DataFrame({"a": values[moved].view(np.int64), "b": values[roots[moved]].view(np.int64)})

    return dealt.groupBy("bucket", "meeting").applyInPandas(compare, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, radius: int = 4, text: str = "text",
                          key: str = "doc_id") -> DataFrame:
    """Each document's ``fingerprint`` (long) and ``component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    a component is everything reachable over links and is named by its
    smallest key. Texts without words (null, empty, white space) share
    fingerprint 0 and are linked like any other. A text of fewer words than a
    shingle has one shingle, the whole text.
    """
    def start():
        def compute(texts):
            return [np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)]
        return compute

    marked = stored(map_texts(docs, start, "fp long", text, (key,)), "fingerprints")
    distinct = stored(marked.groupBy("fp").agg(F.min(key).alias("first")), "distinct-fingerprints")
    links = linked_fingerprints(distinct.select("fp"), distinct.count(), radius)
    chained = distinct.join(components(stored(links, "fingerprint-links")).withColumnRenamed("node", "fp"), "fp")
    first = chained.groupBy("component").agg(F.min("first").alias("smallest"))
    chained = chained.join(first, "component").select("fp", "smallest")
    named = distinct.join(chained, "fp", "left").select("fp", F.coalesce("smallest", "first").alias("component_id"))
    return marked.join(named, "fp").select(
        key, F.col("fp").alias("fingerprint"), "component_id")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of every near-duplicate group: its smallest ``doc_id``, a null only where there is no other.

    Rows are told apart by id and text, so an id that several texts share
    keeps each text that is not a copy. Of rows repeated in full one stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text")).alias("row")
    groups = near_duplicate_groups(docs.select(row, "text"), key="row")
    first = stored(groups.where("row = component_id").groupBy("row").count(), "first-documents")
    kept = docs.select(row, F.struct("*").alias("document")).join(first.select("row"), "row", "left_semi")
    if not first.where("count > 1").isEmpty():  # only then are texts worth a shuffle
        kept = kept.dropDuplicates(["row"])
    return kept.select("document.*")
