"""Merkle manifests against trees built level by level. All rows are made up."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from airpicture.llm.merkle import folded, prove_rows, row_digest, siblings


def H(text):
    return sha256(text.encode()).hexdigest()


def tree(leaves):
    """Root, and per leaf the siblings up to it."""
    proofs, level = [[] for _ in leaves], list(leaves)
    height = 0
    while len(level) > 1:
        for i, proof in enumerate(proofs):
            at = (i >> height) ^ 1
            proof.append(level[at] if at < len(level) else "")
        level = [H("".join(level[i:i + 2])) for i in range(0, len(level), 2)]
        height += 1
    return level[0], ["".join(p) for p in proofs]


@pytest.mark.parametrize("block_levels", [1, 2, 12])
def test_equals_trees_built_level_by_level(spark, block_levels):
    sizes = {None: 1, "": 2, "a": 37, "z": 8, "é": 5}
    rows = [(g, i, f"{g}{i}") for g, n in sizes.items() for i in range(n)] + [("z", 3, "z3"), ("z", None, "no key")]
    docs = spark.createDataFrame(rows, "lang string, doc_id long, root string").withColumn("leaf", F.sha2("root", 256)).repartition(4)
    got = prove_rows(docs, block_levels=block_levels).select(
        "lang", "doc_id", "leaf", "subroot", "root", siblings(F.col("proof")).alias("siblings"), folded(F.col("leaf"), F.col("proof")).alias("up"))
    order = lambda r: (r[1] is not None, r[1] or 0, H(r[2]))
    groups = {g: sorted((r for r in rows if r[0] == g), key=order) for g in sizes}
    trees = {g: tree([H(r[2]) for r in members]) for g, members in groups.items()}
    root, above = tree([subroot for subroot, _ in trees.values()])
    want = [(g, r[1], H(r[2]), trees[g][0], root, proof + up, root)
            for (g, members), up in zip(groups.items(), above, strict=True) for r, proof in zip(members, trees[g][1], strict=True)]
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted(want, key=str)


def test_single_row_and_no_rows(spark):
    docs = spark.createDataFrame([("x", 1, "leaf")], "lang string, doc_id long, leaf string")
    row = prove_rows(docs).first()
    assert (row.subroot, row.root, row.proof) == ("leaf", "leaf", [])
    assert prove_rows(docs.limit(0)).collect() == []


def test_row_digest_tells_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "-"), ("-", None), ("é", "")], "a string, b string")
    digests = [r[0] for r in rows.select(row_digest(F.col("a"), F.col("b"))).collect()]
    assert digests[0] == H("2:ab1:c") and digests[2] == H("-1:-") and digests[4] == H("2:é0:")
    assert len(set(digests)) == 5
