"""Prepare a text corpus for training: filter, de-duplicate, tokenise and pack.

Each stage takes (spark, docs, tables_dir), works on all documents that the
stage before it kept, and is written as Parquet before the next one reads it.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airpicture.llm import packing, quality, simhash, toxicity
from airpicture.llm.batches import read_table, stored

STAGES = [
    ("toxicity", toxicity.drop_toxic),
    ("quality rules", quality.keep_good_quality),
    ("near duplicates", simhash.keep_one_of_each),
    ("packing", packing.pack_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of the prepared corpus, packed into training sequences."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
