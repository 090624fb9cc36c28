"""Per-document work in Arrow batches, and tables kept between steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.llm.text_arrays import slices
from stowage.sources.workspace import run_dir, shared_dir


def map_texts(
    docs: DataFrame,
    text: str,
    keep: Sequence[str],
    fields: str,
    work: Callable[[pa.Array], Sequence],
) -> DataFrame:
    """The `keep` columns of every row and what `work` makes of its text.

    `work` gets whole texts (a null counts as empty), about a megabyte at a
    time, and returns one array or list per field of the schema `fields`.  The
    new columns replace kept ones of the same name.
    """
    new = T.StructType.fromDDL(fields) if isinstance(fields, str) else fields
    keep = [c for c in keep if c not in new.names]
    rows = docs.select(docs[text].cast("string").alias("text"), *[docs[c].alias(f"k{i}") for i, c in enumerate(keep)])
    schema = T.StructType([*[T.StructField(c, docs.schema[c].dataType) for c in keep], *new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).fill_null("")
            for at, part in slices(texts):
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in work(part)]
                kept = [c.slice(at, len(part)) for c in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays([*kept, *made], names=schema.names)

    return rows.mapInArrow(run, schema)


def kept(df: DataFrame) -> DataFrame:
    """The rows, computed once and stored in the shared checkpoint folder, so
    that losing an executor loses none of them."""
    shared_dir(df.sparkSession)  # sets a local folder where a local session has none
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """As `kept`, but as a compressed table, for many rows of moderate size.
    Reading it again may deal the rows to other partitions."""
    path = run_dir(df.sparkSession, "steps")
    # small row groups, as every task holds one in memory
    df.write.option("compression", "zstd").option("parquet.block.size", 16 << 20).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Column that names a row by its content.
ROW_KEY = "__row_key"


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ROW_KEY, a hash of all columns; equal rows share it."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    # the hash passes over nulls, so it also gets which columns are null
    return docs.withColumn(ROW_KEY, F.xxhash64(*columns, F.array(*[c.isNull() for c in columns])))


def take_copies(keyed: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of `keyed` without ROW_KEY, each as often as wanted.

    `wanted` has (ROW_KEY, copies, rows): how many copies the `rows` equal rows
    of a key make together.  They share them as evenly as can be.
    """
    columns = [c for c in keyed.columns if c != ROW_KEY]
    rows = keyed.select(ROW_KEY, F.struct(*[f"`{c}`" for c in columns]).alias("row"))
    rows = rows.withColumn("nth", F.row_number().over(Window.partitionBy(ROW_KEY).orderBy(F.lit(0))))
    each = F.floor(F.col("copies") / F.col("rows")) + (F.col("nth") <= F.col("copies") % F.col("rows")).cast("int")
    taken = rows.join(wanted.filter("copies > 0"), ROW_KEY)
    return taken.withColumn("copy", F.explode(F.array_repeat(F.lit(0), each.cast("int")))).select("row.*")
