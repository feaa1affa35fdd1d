"""Token counts of whole texts by a two-tier lookup.

A short table of the corpus's most frequent pre-tokens and their token
counts goes to every task; whatever it lacks is encoded once per worker and
remembered there. No pre-token of a text is ever shuffled: only each task's
own short list of frequent pre-tokens is merged to build the table.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpicture.llm.batches import map_texts, read_table
from airpicture.llm.pretokens import Cache, PreTokenizer, default_tokenizer


def frequent_pretokens(docs: DataFrame, tokenizer: str, size: int = 32768, per_task: int = 4096,
                       text: str = "text") -> list[str]:
    """Up to ``size`` pre-tokens that are frequent over all texts.

    Every task counts the pre-tokens of all its texts and reports its
    ``per_task`` most frequent; the reports are summed. The table only saves
    time: a pre-token missing from it is encoded where it is met.
    """
    def count(batches):
        cutter, seen = PreTokenizer(tokenizer), Counter()
        for batch in batches:
            for value in batch.column(0).cast(pa.binary()).to_pylist():
                seen.update(cutter.split((value or b"").decode("utf-8", "replace")) or ())
                if len(seen) > 64 * per_task:
                    seen = Counter(dict(seen.most_common(8 * per_task)))
        top = seen.most_common(per_task)
        yield pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["piece", "n"])

    counted = docs.select(F.col(text).cast("binary")).mapInArrow(count, "piece string, n long")
    top = counted.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(size)
    return [r.piece for r in top.collect()]


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = 2048, text: str = "text",
                 keep=("doc_id",), table_size: int = 32768) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to each document.

    Counts equal the tokenizer library's own for the whole text, without
    added special tokens; a special token's string inside a text counts as
    the library counts it. Null and empty texts have 0 bytes and 0 tokens.
    """
    path = tokenizer or default_tokenizer()
    cutter = PreTokenizer(path)
    table = {w: len(cutter.encode_pretoken(w)) for w in frequent_pretokens(docs, path, table_size, text=text)}
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def start():
        cutter = PreTokenizer(path)
        lengths = Cache(lambda piece: len(cutter.encode_pretoken(piece)), shared.value)

        def tokens(value: bytes) -> int:
            whole = value.decode("utf-8", "replace")
            pieces = cutter.split(whole)
            return len(cutter.encode(whole)) if pieces is None else sum(map(lengths.__getitem__, pieces))

        def compute(texts):
            n = [tokens(t) if t else 0 for t in texts]
            return [[len(t or b"") for t in texts], n, [x > limit for x in n]]

        return compute

    return map_texts(docs, start, "n_bytes long, n_tokens long, over_limit boolean", text, keep)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 2,048-token context."""
    return count_tokens(read_table(spark, tables_dir, "documents"))
