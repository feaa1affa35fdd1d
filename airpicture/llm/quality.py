"""Quality rules and a linear classifier over hashed word and character n-grams."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpicture.llm.batches import map_texts, read_table
from airpicture.llm.pretokens import Cache
from airpicture.llm.toxicity import labelled_sample, logistic_fit

SYMBOLS = b"#*$%&|<>"
SLOTS = 1 << 16
MIX = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier that spreads codes over the slots


def _number(words: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """Each word's number in order of first occurrence, and the different words."""
    seen: dict[bytes, int] = {}
    ids = np.array([seen.setdefault(w, len(seen)) for w in words], np.uint64)
    return ids, list(seen)


def repeated_words(ids: np.ndarray, different: int, window: int = 5) -> int:
    """Words inside windows of ``window`` words that occur at least twice."""
    if len(ids) <= window or different == len(ids):
        return 0
    codes, base = ids, max(different, 2)
    joined = 1
    while joined < window:  # exact codes of growing windows; numbered anew before they could overflow
        if int(codes.max()) + 1 > 2**63 // base:
            codes = np.unique(codes, return_inverse=True)[1].astype(np.uint64)
        codes = codes[:-1] * np.uint64(base) + ids[joined:]
        joined += 1
    _, inverse, count = np.unique(codes, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(count[inverse] > 1)
    edges = np.zeros(len(ids) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def text_measures(text: bytes | None, words: list[bytes], ids: np.ndarray, different: int) -> tuple[int, ...]:
    """Words, their characters, symbols, repeated lines and words in repeated 5-word windows."""
    text = text or b""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(b"".join(words).decode("utf-8", "replace")), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(ids, different))


def _slots(codes: np.ndarray, family: int) -> np.ndarray:
    return ((codes * np.uint64(4) + np.uint64(family)) * MIX >> np.uint64(64 - 16)).astype(np.int64)


def features(text: bytes | None, ids: np.ndarray, hashes: np.ndarray) -> list[np.ndarray]:
    """Slots of the text's words, word pairs and runs of 3 and 4 bytes."""
    word = hashes[ids.astype(np.int64)]
    letters = np.frombuffer(text or b"", np.uint8).astype(np.uint64)
    three = letters[:-2] << np.uint64(16) | letters[1:-1] << np.uint64(8) | letters[2:]
    four = three[:-1] << np.uint64(8) | letters[3:]
    return [_slots(word, 0), _slots(word[:-1] * np.uint64(31) + word[1:], 1), _slots(three, 2), _slots(four, 3)]


class Reader:
    """Turns texts into measures and feature slots; word hashes are remembered per worker."""

    def __init__(self):
        self.hashes = Cache(crc32)

    def __call__(self, text: bytes | None) -> tuple[tuple[int, ...], list[np.ndarray]]:
        words = (text or b"").split()
        ids, different = _number(words)
        hashes = np.fromiter(map(self.hashes.__getitem__, different), np.uint64, len(different))
        return text_measures(text, words, ids, len(different)), features(text, ids, hashes)


def margin(weights: np.ndarray, slots: list[np.ndarray]) -> float:
    """The linear score: mean weight of each family of features, summed."""
    return float(sum(weights[s].mean() for s in slots if len(s)))


def train(texts: list[bytes | None], good: np.ndarray, epochs: int = 6, rate: float = 2.0) -> tuple[np.ndarray, float, float]:
    """Weights by stochastic gradient steps, then Platt scaling on the fifth that training left out."""
    read, order = Reader(), np.random.default_rng(7)
    rows = []
    for text in texts:
        slots, counts = [], []
        for s in read(text)[1]:
            if len(s):
                u, n = np.unique(s, return_counts=True)
                slots.append(u.astype(np.int32))
                counts.append((n / len(s)).astype(np.float32))
        rows.append((np.concatenate(slots), np.concatenate(counts)) if slots else (np.zeros(0, np.int32), np.zeros(0, np.float32)))
    weights, seen, bias = np.zeros(SLOTS, np.float32), np.full(SLOTS, 1e-4, np.float32), 0.0
    held = np.arange(len(rows)) % 5 == 0
    balance = np.where(good, 0.5 / max(good.mean(), 1e-6), 0.5 / max(1 - good.mean(), 1e-6))
    for _ in range(epochs):
        for i in order.permutation(np.flatnonzero(~held)).tolist():
            slots, x = rows[i]
            p = 1 / (1 + np.exp(-np.clip(bias + weights[slots] @ x, -30, 30)))
            step = balance[i] * (good[i] - p)
            bias += 0.05 * step
            slope = step * x
            seen[slots] += slope * slope
            weights[slots] += rate * slope / np.sqrt(seen[slots])
    scores = np.array([weights[s] @ x for s, x in rows])
    return weights, *logistic_fit(scores[held], good[held])


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 8000, text: str = "text") -> tuple[np.ndarray, float, float]:
    """Weights, bias and slope learned from about ``rows`` labelled documents.

    The sample is bounded, so one task trains on it. Without labels of both
    kinds the weights are zero and every text gets the same probability.
    """
    sample = labelled_sample(docs, labels, "quality", rows, text=text)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id")
        weights, bias, slope = train(group["text"].tolist(), group["quality"].to_numpy() > 0)
        return pd.DataFrame({"weights": [weights.astype("<f4").tobytes()], "bias": [bias], "slope": [slope]})

    fitted = sample.groupBy().applyInPandas(fit, "weights binary, bias double, slope double").first()
    if not fitted:
        return np.zeros(SLOTS, np.float32), 0.0, 0.0
    return np.frombuffer(fitted.weights, "<f4"), fitted.bias, fitted.slope


def judge_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, keep=("doc_id",), text: str = "text",
                  rows: int = 8000) -> DataFrame:
    """Add text measures, the rules' verdict, the classifier's probability of good quality and ``kept``.

    ``base_failed``: fewer than 10 words, or more than a fifth of the words in
    repeated 5-word windows. ``kept``: not failed and a probability of at
    least ``threshold``. Null, empty and wordless texts have no words and fail.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_quality(docs, labels, rows, text))

    def start():
        (weights, bias, slope), read = model.value, Reader()

        def one(text):
            measures, slots = read(text)
            n, repeats = measures[0], measures[4]
            failed = n < 10 or 100 * repeats > 20 * n
            good = float(1 / (1 + np.exp(-np.clip(bias + slope * margin(weights, slots), -30, 30))))
            return *measures, failed, good, not failed and good >= threshold

        return lambda texts: list(zip(*map(one, texts), strict=True))

    return map_texts(docs, start, "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                                  "base_failed boolean, good_quality double, kept boolean", text, keep)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures and the keep-or-drop verdict for every document."""
    return judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass the rules and the classifier."""
    judged = judge_quality(docs, read_table(spark, tables_dir, "labels"), keep=None)
    return judged.where("kept").select("row.*")
