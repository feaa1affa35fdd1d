"""Arrow-batch helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from airpicture.session import new_work_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from files that every executor can reach, so a
    lost executor never forces the steps before this one to run again.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def column(name: str):
    return F.col(f"`{name.replace('`', '``')}`")


def map_texts(
    docs: DataFrame,
    start: Callable[[], Callable[[list[bytes | None]], list]],
    result: str,
    text: str = "text",
    keep: Iterable[str] | None = ("doc_id",),
    rows: int = 512,
) -> DataFrame:
    """Add columns that a Python function computes from each whole text.

    ``start`` runs once per task and returns the function, which takes the
    texts of up to ``rows`` rows as UTF-8 bytes (null stays None) and returns
    one sequence per field of ``result``. ``keep`` names the columns to carry
    along untouched; one that shares its name with a result field is replaced
    by the result. With None all columns are carried along inside the struct
    ``row``, where no result can replace them.
    """
    added = _parse_datatype_string(result)
    names = {c.lower() for c in added.fieldNames()}
    kept = docs.columns if keep is None else [c for c in keep if c.lower() not in names]
    packed = docs.select(
        F.struct(*[column(c).alias(c) for c in kept] or [F.lit(0).alias("none")]).alias("row"),
        *([] if text in kept else [column(text).cast("binary").alias("text")]),
    )
    types = [to_arrow_type(f.dataType) for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                source = part.column(0).field(kept.index(text)) if text in kept else part.column(1)
                columns = compute(source.cast(pa.binary()).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, type=t) for c, t in zip(columns, types, strict=True))],
                    ["row", *added.fieldNames()],
                )

    schema = StructType([StructField("row", packed.schema["row"].dataType), *added.fields])
    out = packed.mapInArrow(run, schema)
    return out if keep is None else out.select(*[F.col("row").getField(c).alias(c) for c in kept], *added.fieldNames())

