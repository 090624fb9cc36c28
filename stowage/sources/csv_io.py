"""CSV sinks and readers for exported tables.

Every CSV is written with a header line, keeps leading and trailing spaces of
text (Spark trims them by default when writing) and doubles embedded quotes,
and is read back with a declared schema, never with inference.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.sources.workspace import remove_run_dir, run_dir

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # quoted line breaks keep a file from being split, so files stay moderate
    "maxRecordsPerFile": "2000000",
}

# Quoted empty fields are read as this text, unquoted ones as NULL.
_EMPTY = "\x00"

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "multiLine": "true",
    "emptyValue": _EMPTY,
}


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as CSV part files with a header, replacing ``path``.

    With ``partition_by``, rows are rebalanced by those columns first, so
    adaptive execution writes few files per folder and splits a hot value
    over several tasks."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    # "static" also removes folders of values that no longer occur
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").options(**_WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def write_csv_counted(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Write like ``write_csv`` and return the number of rows written,
    counted by the write job itself (no second pass over the data)."""
    seen = Observation()
    write_csv(df.observe(seen, F.count(F.lit(1)).alias("rows")), path, partition_by)
    return int(seen.get["rows"])


def write_all(jobs: dict[str, tuple[DataFrame, str]], threads: int = 8) -> dict[str, int]:
    """Write several independent tables concurrently; returns name -> rows.

    Each write is its own Spark job; submitting them from a few threads lets
    the scheduler fill idle executors while another job is finishing."""
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(jobs)))) as pool:
        futures = {name: pool.submit(write_csv_counted, df, path) for name, (df, path) in jobs.items()}
        return {name: future.result() for name, future in futures.items()}


def dated_path(root: str, day: _dt.date) -> str:
    """``root/YYYY/MM/DD``."""
    return f"{root.rstrip('/')}/{day:%Y}/{day:%m}/{day:%d}"


def write_dated_csv(df: DataFrame, root: str, day: _dt.date) -> str:
    """Write one day's rows under ``root/YYYY/MM/DD``, replacing only that
    day's folder; other days stay untouched."""
    return write_csv(df, dated_path(root, day))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = True) -> DataFrame:
    """Read CSV part files that each start with a header line.

    Text comes back exactly as written: empty text, NULL and names with line
    breaks stay apart.  Where no text holds ``line_breaks``, several tasks can
    share a large file."""
    rows = spark.read.schema(schema).options(**_READ_OPTIONS | {"multiLine": str(line_breaks).lower()}).csv(path)
    texts = [f.name for f in schema if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({c: F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)) for c in texts})


def has_line_breaks(rows: DataFrame) -> bool:
    """Whether any text of ``rows`` holds a line break."""
    texts = [f.name for f in rows.schema if isinstance(f.dataType, T.StringType)]
    return not rows.filter(F.concat_ws("", *texts).rlike("[\\r\\n]")).isEmpty()


def compact_csv(spark: SparkSession, parts: str, out: str, schema: T.StructType) -> str:
    """Merge the part files under ``parts`` into one CSV file with a single
    header line, written as the only part file of folder ``out``.

    Each part's own header is dropped by the reader (one header per file),
    so a data line that merely looks like a header is kept.  The input folder
    is left unchanged.  Many tasks read and write the rows, as files without
    headers; only the bytes of these are then joined one after the other, at
    any number of rows.
    """
    rows = read_csv(spark, parts, schema)
    staging = run_dir(spark, "compact_csv")
    try:
        rows.write.options(**_WRITE_OPTIONS | {"header": "false"}).csv(staging)
        write_csv(rows.limit(0), out)  # the header line alone
        _append_files(spark, single_csv_file(spark, out), _part_files(spark, staging))
    finally:
        remove_run_dir(spark, staging)
    return out


def _append_files(spark: SparkSession, first: str, others: list[str]) -> None:
    """Put the bytes of ``others`` behind those of ``first``, a file written in
    this run.  Not every file system can append, so a new file takes its place."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path
    target = path(first)
    fs = target.getFileSystem(conf)
    joined = path(target.getParent(), "_joined")  # readers skip this name
    stream = fs.create(joined, False)
    try:
        for name in [first, *others]:
            source = path(name)
            data = source.getFileSystem(conf).open(source)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(data, stream, conf, False)
            finally:
                data.close()
    finally:
        stream.close()
    fs.delete(target, False)
    if not fs.rename(joined, target):
        raise RuntimeError(f"could not put the merged file at {first}")


def _part_files(spark: SparkSession, folder: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(
        str(status.getPath().toString())
        for status in fs.listStatus(path)
        if status.getPath().getName().startswith("part-")
    )


def single_csv_file(spark: SparkSession, folder: str) -> str:
    """Path of the one data file inside a folder written by ``compact_csv``."""
    names = _part_files(spark, folder)
    if len(names) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(names)}")
    return names[0]
