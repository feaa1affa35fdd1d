"""Shared-line removal against a plain restatement. All texts are made up."""

import random
from collections import defaultdict

import pytest

from airpicture.llm.line_dedup import drop_shared_lines, seen_again

KEY = {i: i + 32 for i in range(65, 91)}


def expected(rows, min_chars, min_docs):
    """Texts after removal, by brute force over all lines; every row is a document."""
    key = lambda line: line.strip(" \t\n\v\f\r").translate(KEY)
    holders = defaultdict(list)
    for number, (doc_id, text) in enumerate(rows):
        for k in {key(line) for line in (text or "").split("\n")}:
            if len(k) >= min_chars:
                holders[k].append(doc_id)
    lost = {k: max((d for d in ids if d is not None), default=None) for k, ids in holders.items() if len(ids) >= min_docs}
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if key(x) not in lost or lost[key(x)] == doc_id]
        out.append((doc_id, text if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def rows_of(seed, n):
    pick = random.Random(seed)
    lines = [f"{'Ünï' * pick.randrange(1, 5)} line {i}" for i in range(60)] + ["", "  ", "\ttabbed line of words  ", "short"]
    texts = ["\n".join(pick.choice(lines).swapcase() if pick.random() < 0.2 else pick.choice(lines) for _ in range(pick.randrange(1, 9)))
             for _ in range(n)]
    return list(enumerate(texts))


@pytest.mark.parametrize("bits", [1 << 16, 1 << 29])
def test_equals_brute_force_whatever_the_filter_size(spark, bits):
    rows = rows_of(1, 300) + [(900, None), (901, ""), (902, "\n\n"), (903, "a shared very long line\n" * 5000), (5, rows_of(1, 300)[5][1]),
                              (None, "a shared very long line"), (None, "only rows without a key\n"), (None, "only rows without a key")]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, n_lines int").repartition(5)
    got = drop_shared_lines(docs, 12, 2, max_filter_bits=bits)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(rows, 12, 2)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert drop_shared_lines(docs).collect() == []


def test_filter_holds_lines_seen_again_only(spark):
    docs = spark.createDataFrame([("first line\nonce",), ("first line\ntwice\ntwice",)], "text string").repartition(2)
    bits = sum(byte.bit_count() for byte in seen_again(docs, 4, 1 << 16))
    assert 1 <= bits <= 3  # one line, three hashes
