"""A class-based bigram language model and the log-probability of every text.

All words but the rarest, and groups of rare words that share an ending, are
clustered by the exchange method: each moves to the class that most raises the
likelihood of the corpus's class bigrams. A text's probability is the product
of class transitions and of each word's share of its class.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from airpicture.llm.batches import column, read_table, stored

# Arrow types of a scored row: row, word, n, n_tokens, n_known, log_count, log_class.
TYPES = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
END = b""  # closes every text and stands before its first word; no word is empty


def _tokens(text: bytes | None) -> list[bytes]:
    return [*(text or b"").lower().split(), END]


def _texts(batches):
    """The texts of Arrow batches, few of them held at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            yield from batch.column(0).slice(at, 256).to_pylist()


def count_tokens(docs: DataFrame, text: str = "text", most: int = 400_000) -> DataFrame:
    """(``word``, ``n``) over all texts, summed within each task before the shuffle."""
    def count(batches):
        seen: Counter = Counter()

        def flush():
            return pa.RecordBatch.from_arrays([pa.array(seen, pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for value in _texts(batches):
            seen.update(_tokens(value))
            if len(seen) > most:
                yield flush()
                seen.clear()
        yield flush()

    parts = docs.select(column(text).cast("binary")).mapInArrow(count, "word binary, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def _ending_group(word: bytes, groups: int) -> int:
    return crc32(word[-2:]) % groups


def _hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word, 42) >> 1


@dataclass
class Vocabulary:
    """Numbers for words: END is 0, then the most frequent words, then further clustered words, then ending groups."""

    words: list[bytes]
    counts: np.ndarray
    clustered: int  # so many of ``words`` are clustered by themselves, the others with their group
    hashes: np.ndarray  # of the further clustered words, ascending
    groups: int

    @property
    def size(self) -> int:
        """How many items are clustered: words and ending groups."""
        return self.clustered + len(self.hashes) + self.groups

    def numbers(self) -> Callable[[list[bytes]], np.ndarray]:
        """A function that gives the numbers of many words."""
        known = {w: i for i, w in enumerate(self.words)}
        first, end = len(self.words), len(self.hashes)

        def number(words: list[bytes]) -> np.ndarray:
            found = np.fromiter(map(known.get, words, repeat(-1)), np.int64, len(words))
            missing = np.flatnonzero(found < 0)
            others = [words[i] for i in missing.tolist()]
            if others and end:
                hashes = np.fromiter(map(_hash, others), np.int64, len(others))
                at = np.minimum(np.searchsorted(self.hashes, hashes), end - 1)
                hit = self.hashes[at] == hashes
                found[missing[hit]] = first + at[hit]
                missing = missing[~hit]
            found[missing] = [first + end + _ending_group(words[i], self.groups) for i in missing.tolist()]
            return found

        return number

    def items(self) -> np.ndarray:
        """The clustered item of every number: a word of its own or an ending group."""
        groups = self.size - self.groups
        rare = [groups + _ending_group(w, self.groups) for w in self.words[self.clustered :]]
        return np.concatenate([np.arange(self.clustered), np.array(rare, int), np.arange(self.clustered, self.size)])


def _summed(codes: list[np.ndarray], n: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Different codes, ascending, and the sum of their counts."""
    codes, n = np.concatenate(codes), np.concatenate(n)
    order = np.argsort(codes, kind="stable")  # quick, as each part is in order
    codes = codes[order]
    first = np.flatnonzero(np.diff(codes, prepend=-1))
    return codes[first], np.add.reduceat(n[order], first)


def count_bigrams(docs: DataFrame, vocabulary, blocks: int, text: str = "text", most: int = 600_000) -> DataFrame:
    """Which items follow (``after``) and precede (``before``) each item, and how often, over all texts.

    Item i is in the row of block i % ``blocks``, at place i // ``blocks``. A
    row holds places (as steps), neighbours and counts, one entry per pair of
    items, so that a frequent item's row grows with its different neighbours
    and not with the texts.
    """
    def count(batches):
        known = vocabulary.value
        numbers, items, size = known.numbers(), known.items(), known.size
        per = size // blocks + 1

        def flush(held):
            now = np.concatenate(held)
            last = np.concatenate(([0], now[:-1]))  # every text ends with END, which is 0
            for name, item, other in (("after", last, now), ("before", now, last)):
                codes, n = np.unique((item % blocks * per + item // blocks) * size + other, return_counts=True)
                place, other = np.divmod(codes, size)
                ends = np.searchsorted(place, np.arange(blocks + 1) * per)
                used = np.flatnonzero(np.diff(ends))
                rows = [np.stack([np.diff(place[i:j], prepend=b * per), other[i:j], n[i:j]]).astype("<u4").tobytes()
                        for b, i, j in zip(used, ends[used], ends[used + 1], strict=True)]
                empty = pa.nulls(len(rows), pa.binary())
                sides = [pa.array(rows, pa.binary()) if side == name else empty for side in ("after", "before")]
                yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), *sides], ["block", "after", "before"])

        held, tokens = [], 0
        for value in _texts(batches):
            words = _tokens(value)
            held.append(items[numbers(words)])
            tokens += len(words)
            if tokens > most:
                yield from flush(held)
                held, tokens = [], 0
        if held:
            yield from flush(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = vocabulary.value.size
        sides, limits = [([], []), ([], [])], [most, most]
        for batch in batches:
            block = batch.column(0)[0].as_py()
            for side, (codes, n) in enumerate(sides):
                for part in batch.column(side + 1).drop_null():
                    place, other, times = _entries([part.as_buffer()])
                    codes.append(place * size + other)
                    n.append(times.astype(np.int64))
                if sum(map(len, codes)) > limits[side]:
                    codes[:], n[:] = ([x] for x in _summed(codes, n))
                    limits[side] = max(most, 2 * len(codes[0]))
        merged = []
        for codes, n in sides:
            codes, n = _summed(codes, n)
            place, other = np.divmod(codes, size)
            merged.append(pa.array([[np.stack([np.diff(place, prepend=0), other, n]).astype("<u4").tobytes()]], pa.list_(pa.binary())))
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), *merged], ["block", "after", "before"])

    parts = docs.select(column(text).cast("binary")).mapInArrow(count, "block long, after binary, before binary")
    return parts.groupBy("block").applyInArrow(merge, "block long, after array<binary>, before array<binary>")


def _rows(batches):
    """Block and lists of parts of every row, one by one and without copies, as each is large."""
    for batch in batches:
        for at in range(batch.num_rows):
            yield [batch.column(0)[at].as_py(), *([part.as_buffer() for part in c[at].values] for c in batch.columns[1:])]
        del batch
        pa.default_memory_pool().release_unused()


@contextmanager
def _few_rows_at_once(spark: SparkSession, rows: int = 1):
    """Jobs started inside hand their Python tasks this many rows at a time."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _entries(parts: list[pa.Buffer]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, neighbours and counts of one block."""
    found = [np.frombuffer(p, "<u4").reshape(3, -1) for p in parts]
    return np.concatenate([np.cumsum(f[0], dtype=np.int64) for f in found]), *np.concatenate([f[1:] for f in found], axis=1)


def class_bigrams(bigrams: DataFrame, blocks: int, assigned: np.ndarray, classes: int) -> np.ndarray:
    """How often each class follows each other class; one row of sums per class comes back."""
    shared = bigrams.sparkSession.sparkContext.broadcast(assigned)

    def count(batches):
        assigned, total = shared.value, np.zeros(classes * classes)
        for block, after in _rows(batches):
            place, other, n = _entries(after)
            codes = assigned[place * blocks + block].astype(np.int64) * classes + assigned[other]
            total += np.bincount(codes, n, classes * classes)
        rows = total.astype(np.int64).reshape(classes, classes)
        used = np.flatnonzero(rows.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array([rows[i].tobytes() for i in used], pa.binary())],
                                         ["item", "next"])

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.int64) for x in group["next"])
        return pd.DataFrame({"item": [group["item"].iloc[0]], "next": [total.tobytes()]})

    parts = bigrams.select("block", "after").mapInArrow(count, "item long, next binary")
    table = np.zeros((classes, classes), np.int64)
    with _few_rows_at_once(bigrams.sparkSession):
        for row in parts.groupBy("item").applyInPandas(add, "item long, next binary").collect():
            table[row.item] = np.frombuffer(row.next, np.int64)
    return table


def _entropy(n: np.ndarray) -> np.ndarray:
    return n * np.log(np.maximum(n, 1))


def _added(table: np.ndarray, held: np.ndarray, more: np.ndarray) -> np.ndarray:
    """How the entropies of each row of an item's table change when ``more``, which is mostly zero, is added to the row."""
    item, other = np.nonzero(more)
    first = np.flatnonzero(np.diff(item, prepend=-1))
    result = np.zeros(more.shape)
    if len(first):
        change = _entropy(table[item, :, other] + more[item, other][:, None]) - held[item, :, other]
        result[item[first]] = np.add.reduceat(change, first)
    return result


def _gains(table: np.ndarray, after: np.ndarray, before: np.ndarray, itself: np.ndarray, held: np.ndarray | None = None) -> np.ndarray:
    """What each class would add to the likelihood by taking in an item, for many items at once.

    ``table`` holds, per item, the class bigrams without that item; ``after``
    and ``before`` its neighbours per class, ``itself`` how often it follows itself.
    ``held`` is the entropy of ``table``, if known.
    """
    itself = itself[:, None]
    held, diagonal = _entropy(table) if held is None else held, np.diagonal(table, axis1=1, axis2=2)
    gain = _added(table, held, after) + _added(table.swapaxes(1, 2), held.swapaxes(1, 2), before)
    gain += (_entropy(diagonal + after + before + itself) + _entropy(diagonal)
             - _entropy(diagonal + after) - _entropy(diagonal + before))
    for side, sums in ((after, table.sum(2) + before), (before, table.sum(1) + after)):  # class totals without the item
        gain -= _entropy(sums + side.sum(1, keepdims=True) + itself) - _entropy(sums)
    return gain


def exchange_classes(bigrams: np.ndarray, classes: int, sweeps: int = 12) -> np.ndarray:
    """Each item's class, moving one item at a time to where the class-bigram likelihood is highest."""
    size = len(bigrams)
    assigned = np.empty(size, int)
    assigned[np.argsort(-bigrams.sum(0), kind="stable")] = np.arange(size) % classes
    member = np.eye(classes, dtype=np.int64)[assigned]
    table = member.T @ bigrams @ member
    for _ in range(sweeps):
        moved = 0
        for i in range(size):
            itself = bigrams[i, i]
            after, before = bigrams[i] @ member, bigrams[:, i] @ member
            old = assigned[i]
            after[old] -= itself
            before[old] -= itself
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= itself
            gain = _gains(table[None], after[None], before[None], np.array([itself]))[0]
            new = int(np.argmax(gain)) if gain.max() > gain[old] + 1e-6 else old
            table[new] += after
            table[:, new] += before
            table[new, new] += itself
            member[i, old], member[i, new] = 0, 1
            assigned[i] = new
            moved += new != old
        if not moved:
            break
    return assigned


def exchange_all(bigrams: DataFrame, blocks: int, assigned: np.ndarray, table: np.ndarray, turn: int) -> np.ndarray:
    """Each item's class after every second item moved to where the class-bigram likelihood is highest.

    The tasks weigh their items against the same ``table``. Items that move at
    the same time don't see each other's moves, so the other half keeps still.
    """
    shared = bigrams.sparkSession.sparkContext.broadcast((assigned, table.astype(float)))

    def move(batches):
        assigned, table = shared.value
        classes, entropy = len(table), _entropy(table)
        for block, *sides in _rows(batches):
            result = assigned[block::blocks].copy()
            near = []
            for parts in sides:
                place, other, n = _entries(parts)
                near.append(np.bincount(place * classes + assigned[other], n, len(result) * classes).reshape(-1, classes))
            same = place * blocks + block == other
            itself = np.bincount(place[same], n[same], len(result))
            moving = np.arange(turn % 2, len(result), 2)
            for at in range(0, len(moving), 64):
                chosen = moving[at : at + 64]
                old, each, own = result[chosen], np.arange(len(chosen)), itself[chosen]
                after, before = near[0][chosen], near[1][chosen]
                after[each, old] -= own
                before[each, old] -= own
                rest = np.repeat(table[None], len(chosen), axis=0)
                rest[each, old] -= after
                rest[each, :, old] -= before
                rest[each, old, old] -= own
                held = np.repeat(entropy[None], len(chosen), axis=0)  # differs in one row and column
                held[each, old] = _entropy(rest[each, old])
                held[each, :, old] = _entropy(rest[each, :, old])
                gain = _gains(rest, after, before, own, held)
                result[chosen] = np.where(gain.max(1) > gain[each, old] + 1e-6, gain.argmax(1), old)
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([result.tobytes()], pa.binary())],
                                             ["block", "classes"])

    result = assigned.copy()
    with _few_rows_at_once(bigrams.sparkSession):
        for row in bigrams.select("block", "after", "before").mapInArrow(move, "block long, classes binary").collect():
            result[row.block :: blocks] = np.frombuffer(row.classes, assigned.dtype)
    return result


def _likelihood(table: np.ndarray) -> float:
    return _entropy(table).sum() - _entropy(table.sum(0)).sum() - _entropy(table.sum(1)).sum()


@dataclass
class ClassModel:
    """Log10 terms per word number and per pair of classes."""

    vocabulary: Vocabulary
    log_count: np.ndarray  # of (count + 0.5) by word number; a last 0 for all other words, whose counts are looked up by a join
    word_class: np.ndarray
    log_step: np.ndarray  # class after class, less the class's total, so that adding log_count gives the word's probability
    tokens: int
    types: int


def fit_language_model(docs: DataFrame, text: str = "text", frequent: int = 100_000, own: int = 512, groups: int = 64,
                       classes: int = 32, least: int = 5, rounds: int = 6,
                       block_tokens: int = 200_000) -> tuple[ClassModel, DataFrame]:
    """The model and the stored table of all word counts.

    Every word that occurs ``least`` times is clustered by itself, and so are
    the ``own`` most frequent ones, whose classes are found first. Neighbour
    counts stay in a stored table. The driver holds the ``frequent`` most
    frequent words, and a hash and a class of each further clustered word.
    """
    spark = docs.sparkSession
    counts = stored(count_tokens(docs, text), "word-counts")
    words = counts.where(F.length("word") > 0)
    top = words.orderBy(F.desc("n"), "word").limit(frequent).toArrow()
    tokens, types, ends = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(
        F.sum(F.when(F.length("word") == 0, F.col("n"))), F.lit(0))).first()
    known, n = [END, *top["word"].to_pylist()], np.array([ends, *top["n"].to_pylist()], np.int64)
    clustered = max(min(own, len(known)), 1 + int((n[1:] >= least).sum()))

    def up_to(last: int):
        """Whether a word is among the first ``last`` of ``known``."""
        if last < 2:
            return F.lit(False)
        return (F.col("n") > int(n[last - 1])) | (F.col("n") == int(n[last - 1])) & (F.col("word") <= F.lit(known[last - 1]))

    ending = (F.crc32(F.expr("substring(word, greatest(length(word) - 1, 1), 2)")) % groups).cast("int")
    further = words.where((F.col("n") >= least) & ~up_to(len(known))).select(
        F.shiftrightunsigned(F.xxhash64("word"), 1).alias("hash"), ending.alias("g")).toArrow()
    order = np.argsort(further["hash"].to_numpy())
    vocabulary = Vocabulary(known, n, clustered, further["hash"].to_numpy()[order], groups)
    rare = np.ones(groups)  # an unseen word of each ending
    for r in words.where((F.col("n") < least) & ~up_to(clustered)).groupBy(ending.alias("g")).count().collect():
        rare[r["g"]] += r["count"]

    blocks = max(1, min(vocabulary.size, -(-tokens // block_tokens)))
    with _few_rows_at_once(spark, 200):
        bigrams = stored(count_bigrams(docs, spark.sparkContext.broadcast(vocabulary), blocks, text), "word-neighbours")
    # The most frequent words find their classes first, together with the other words as groups of equal endings.
    first = min(own, clustered)
    start = np.concatenate([np.arange(first), [first + _ending_group(w, groups) for w in known[first:clustered]],
                            first + further["g"].to_numpy()[order], first + np.arange(groups)]).astype(np.int32)
    table = class_bigrams(bigrams, blocks, start, first + groups)
    found = exchange_classes(table, classes)
    member = np.eye(classes, dtype=np.int64)[found]
    assigned, pairs = found[start].astype(np.int32), member.T @ table @ member
    for turn in range(rounds):
        moved = exchange_all(bigrams, blocks, assigned, pairs, turn)
        found = class_bigrams(bigrams, blocks, moved, classes)
        if _likelihood(found) > _likelihood(pairs):
            assigned, pairs = moved, found

    held = pairs.sum(0)
    total = held + 0.5 * np.bincount(assigned, np.concatenate([np.ones(vocabulary.size - groups), rare]), classes)
    share = (held + 0.5) / (held.sum() + 0.5 * classes)
    step = (pairs + 5 * share) / (pairs.sum(1, keepdims=True) + 5)
    return ClassModel(vocabulary, np.append(np.log10(n + 0.5), 0), assigned[vocabulary.items()],
                      np.log10(step) - np.log10(np.maximum(total, 0.5)), tokens, types), counts


def score_texts(docs: DataFrame, model: ClassModel, counts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``n_tokens``, ``n_known``, ``base_score`` (unigram) and ``score`` (class bigrams) of every text, in log10.

    Frequent words are scored where the text is read. Only rare words are
    joined with their counts, as one row per text and word. Null and empty
    texts consist of the end token alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    spec = _parse_datatype_string("row long, word binary, n long, n_tokens long, n_known long, log_count double, log_class double")
    schema = StructType([StructField("key", docs.schema[key].dataType), *spec.fields])

    def run(batches):
        model = shared.value
        numbers, frequent = model.vocabulary.numbers(), len(model.vocabulary.words)
        row = None
        for batch in batches:
            if row is None and batch.num_rows:
                row = batch.column(2)[0].as_py() << 33
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                head, rare = [], ([], [], [])
                for value in part.column(1).to_pylist():
                    tokens = _tokens(value)
                    ids = numbers(tokens)
                    kind = model.word_class[ids]
                    unknown = np.flatnonzero(ids >= frequent)
                    steps = model.log_step[np.concatenate((model.word_class[:1], kind[:-1])), kind].sum()
                    # A text's sums travel as one more row; its word starts with a space, which no word does.
                    head.append((row, b" %d" % row, 0, len(ids), (len(ids) - len(unknown)) * (model.tokens > 0), model.log_count[np.minimum(ids, frequent)].sum(), steps))
                    words = Counter([tokens[i] for i in unknown.tolist()])
                    for column_, values in zip(rare, (repeat(row, len(words)), words, words.values()), strict=True):
                        column_.extend(values)
                    row += 1
                names = ["key", *spec.fieldNames()]
                columns = [pa.array(c, t) for c, t in zip(zip(*head, strict=True), TYPES, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names)
                if rare[0]:
                    columns = [pa.array(c, t) for c, t in zip(rare, TYPES[:3], strict=True)]
                    empty = [pa.nulls(len(rare[0]), t) for t in (part.column(0).type, *TYPES[3:])]
                    yield pa.RecordBatch.from_arrays([empty[0], *columns, *empty[1:]], names)

    read = docs.select(column(key).alias("key"), column(text).cast("binary").alias("text"),
                       F.spark_partition_id().cast("long").alias("part")).mapInArrow(run, schema)
    found = read.join(counts.select("word", F.col("n").alias("count")), "word", "left")
    total = found.groupBy("row").agg(
        F.first("key", ignorenulls=True).alias(key), F.max("n_tokens").alias("n_tokens"),
        (F.max("n_known") + F.sum(F.when(F.col("count") > 0, F.col("n")).otherwise(0))).alias("n_known"),
        (F.max("log_count") + F.sum(F.col("n") * F.log10(F.coalesce("count", F.lit(0)) + 0.5))).alias("counts"),
        F.max("log_class").alias("classes"))
    unigram = float(np.log10(model.tokens + 0.5 * (model.types + 1)))
    return total.select(key, "n_tokens", "n_known", (F.col("counts") - F.col("n_tokens") * unigram).alias("base_score"),
                        (F.col("counts") + F.col("classes")).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model learned from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model, counts = fit_language_model(docs.where(~held_out))
    return score_texts(docs, model, counts).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
