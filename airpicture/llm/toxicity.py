"""Toxic passages: maximum-scoring segments of token log-odds.

Labelled documents give each word the log-odds of standing in a toxic text
rather than a clean one. The odds are smoothed by Dirichlet priors taken from
the word's own beginnings (4, 5 and 6 bytes), so unseen forms of a known stem
still count. A linear scan finds every maximal passage of a text, and
extreme-value statistics tell which are too high to occur by chance in a clean
text of that length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpicture.llm.batches import map_texts, read_table
from airpicture.llm.pretokens import Cache

STEMS = (4, 5, 6)
EULER_GAMMA = 0.5772156649015329
# Letters in lower case; every other ASCII character separates words.
_TO_WORDS = bytes(b if b >= 128 or chr(b).isalpha() and chr(b).islower() else b + 32 if chr(b).isalpha() else 32
                  for b in range(256))


def text_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TO_WORDS).split()


@dataclass
class ToxicityModel:
    """Word and stem log-odds, the extreme-value constants and the final calibration."""

    odds: dict[tuple[int, bytes], float] = field(default_factory=dict)
    drift: float = 1.0
    decay: float = 1.0  # lambda of the extreme-value distribution
    size: float = 1.0  # its K
    bias: float = 0.0
    slope: float = 0.0

    def word_score(self, word: bytes) -> float:
        for unit in ((0, word), *((n, word[:n]) for n in reversed(STEMS))):
            if unit in self.odds:
                return self.odds[unit] - self.drift
        return -self.drift

    def evidence(self, passages: list[tuple[float, int, int]], n_words: int) -> float:
        """Sum over significant passages of their score beyond what chance reaches; never negative."""
        chance = math.log(max(self.size * max(n_words, 1), 1e-9))
        return sum(max(0.0, self.decay * s - chance) for s, _, _ in passages)

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.bias + self.slope * math.log1p(evidence)))))


def maximal_passages(scores: np.ndarray) -> list[tuple[float, int, int]]:
    """All maximal-scoring passages (score, first word, word after the last), left to right, in linear time."""
    before = np.concatenate(([0.0], np.cumsum(scores)))
    found: list[list] = []  # sum before, sum after, first, end, and the nearest passage to the left that starts lower
    for i in np.flatnonzero(scores > 0).tolist():
        low, high, first = float(before[i]), float(before[i + 1]), i
        at = len(found) - 1
        while True:
            while at >= 0 and found[at][0] >= low:
                at = found[at][4]
            if at < 0 or found[at][1] >= high:
                break
            low, first, previous = found[at][0], found[at][2], found[at][4]
            del found[at:]
            at = previous
        found.append([low, high, first, i + 1, at])
    return [(high - low, first, end) for low, high, first, end, _ in found]


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, rows: int, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """About ``rows`` labelled documents (``key``, ``text``, ``target``) with different texts, chosen by a hash of the key.

    The bound on ``rows`` keeps the label side small enough to broadcast. Null labels are left out.
    """
    known = labels.where(F.col(target).isNotNull()).groupBy(key).agg(F.max(target).cast("int").alias(target))
    share = min(1.0, rows / max(1, known.count()))
    chosen = lambda c: F.pmod(F.xxhash64(c, F.lit("sample")), F.lit(1 << 20)) < int(share * (1 << 20))
    picked = docs.select(key, F.col(text).cast("binary").alias("text")).where(chosen(key)).join(
        F.broadcast(known.where(chosen(key))), key)
    return picked.dropDuplicates(["text"])


def count_words(sample: DataFrame) -> DataFrame:
    """(``word``, ``toxic``, ``clean``): documents of each kind that hold the word."""
    def count(batches):
        for batch in batches:
            seen: dict[bytes, list[int]] = {}
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for word in set(text_words(text)):
                    seen.setdefault(word, [0, 0])[0 if toxic else 1] += 1
            toxic, clean = zip(*seen.values(), strict=True) if seen else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(seen, pa.binary()), pa.array(toxic, pa.int64()), pa.array(clean, pa.int64())],
                ["word", "toxic", "clean"])

    parts = sample.select("text", "toxic").mapInArrow(count, "word binary, toxic long, clean long")
    return parts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def word_odds(counts: DataFrame, least: int = 3, prior: float = 4.0,
              sure: float = 1.0) -> dict[tuple[int, bytes], float]:
    """Smoothed log-odds of every word and stem seen in at least ``least`` documents.

    The prior of a unit is its next shorter stem, weighted as ``prior``
    documents; that of the shortest stem is the overall rate. Odds are moved
    towards zero by ``sure`` standard errors, so chance finds in few documents
    carry no weight.
    """
    units = F.array(F.struct(F.lit(0).alias("n"), F.col("word").alias("unit")), *[
        F.struct(F.lit(n).alias("n"), F.substring("word", 1, n).alias("unit")) for n in STEMS])
    table = (counts.select(F.explode(units).alias("u"), "toxic", "clean").groupBy("u")
             .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where(F.col("toxic") + F.col("clean") >= least).select("u.n", "u.unit", "toxic", "clean").toArrow())
    total = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total[0] or not total[1]:
        return {}
    base = total[0] / (total[0] + total[1])
    logit = lambda p: math.log(p / (1 - p))
    rate: dict[tuple[int, bytes], float] = {}
    odds: dict[tuple[int, bytes], float] = {}
    rows = sorted(zip(*(c.to_pylist() for c in table.columns), strict=True), key=lambda r: (r[0] or 99, r[1]))
    for n, unit, toxic, clean in rows:
        shorter = [(k, unit[:k]) for k in reversed(STEMS) if not n or k < n]
        mean = next((rate[u] for u in shorter if u in rate), base)
        yes, no = toxic + prior * mean, clean + prior * (1 - mean)
        rate[n, bytes(unit)] = yes / (yes + no)
        raised = logit(yes / (yes + no)) - logit(base)
        doubt = sure * math.sqrt(1 / (toxic + 1) + 1 / (clean + 1))
        odds[n, bytes(unit)] = math.copysign(max(0.0, abs(raised) - doubt), raised)
    return odds


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 20000, text: str = "text") -> ToxicityModel:
    """Learn word odds from three quarters of the labelled sample and calibrate on the rest.

    ``rows`` bounds the sample. Without labels of both kinds every text gets
    the same score: the smoothed share of toxic labels.
    """
    sample = labelled_sample(docs, labels, "toxic", rows, text=text)
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(4))
    model = ToxicityModel(odds=word_odds(count_words(sample.where(fold != 0))))
    found = find_passages(sample.where(fold == 0), model, keep=("toxic",)).select("toxic", "n_words", "passages.score").collect()
    toxic = np.array([r.toxic for r in found], bool)
    best = np.array([max(r.score, default=0.0) for r in found])
    length = np.log(np.maximum([r.n_words for r in found], 1))
    if (~toxic).sum() >= 2:
        for _ in range(20):  # method of moments for the best score of clean texts
            rest = best[~toxic] - length[~toxic] / model.decay
            model.decay = float(np.clip(math.pi / math.sqrt(6) / max(rest.std(), 1e-3), 0.5, 2.0))
        model.size = float(np.exp(model.decay * rest.mean() - EULER_GAMMA))
    evidence = np.log1p([model.evidence([(s, 0, 0) for s in r.score], r.n_words) for r in found])
    model.bias, model.slope = logistic_fit(evidence, toxic)
    return model


def logistic_fit(x: np.ndarray, positive: np.ndarray, rounds: int = 200) -> tuple[float, float]:
    """Platt scaling: bias and slope (never negative) that turn ``x`` into a probability, with smoothed targets."""
    yes, no = int(positive.sum()), int((~positive).sum())
    bias, slope = math.log((yes + 1) / (no + 1)), 0.0
    middle, spread = (float(x.mean()), float(x.std())) if len(x) else (0.0, 0.0)
    if not yes or not no or spread < 1e-9:
        return bias, slope
    z, target = (x - middle) / spread, np.where(positive, (yes + 1) / (yes + 2), 1 / (no + 2))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(bias + slope * z, -30, 30)))
        w = np.maximum(p * (1 - p), 0.01)  # bounds the step where the classes are far apart
        curve = np.array([[w.sum(), (w * z).sum()], [(w * z).sum(), (w * z * z).sum()]]) + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, [(target - p).sum(), ((target - p) * z).sum()])
        bias, slope = bias + float(step[0]), max(0.0, slope + float(step[1]))
    return bias - slope * middle / spread, slope / spread


def find_passages(docs: DataFrame, model: ToxicityModel, keep=("doc_id",), text: str = "text") -> DataFrame:
    """Add ``score`` (probability that the text is toxic), ``n_words`` and its ``passages``.

    A passage has its score, first word and the word after its last; only
    passages above what chance gives in a text of that length are listed.
    Null, empty and wordless texts have no passage and the lowest score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value
        known = Cache(model.word_score)

        def one(text):
            words = text_words(text)
            scores = np.fromiter(map(known.__getitem__, words), float, len(words))
            passages = maximal_passages(scores)
            evidence = model.evidence(passages, len(words))
            listed = [{"score": s, "first": a, "end": b} for s, a, b in passages if model.evidence([(s, a, b)], len(words)) > 0]
            return model.probability(evidence), len(words), listed

        return lambda texts: list(zip(*map(one, texts), strict=True))

    return map_texts(docs, start, "score double, n_words long, passages array<struct<score:double,first:int,end:int>>",
                     text, keep)


def toxicity_scores(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, learned from labelled documents outside the held-out third."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity(docs, labels.where(~held_out))
    return find_passages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """The documents whose toxicity is below ``threshold``, learned from all labels."""
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return find_passages(docs, model, keep=None).where(F.col("score") < threshold).select("row.*")
