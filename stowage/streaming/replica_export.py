"""Incremental daily disk-replica export with Structured Streaming.

Snapshot rows arrive as files appended to a folder.  Each micro-batch:

1. sums its disk rows per (snapshot_date, site, dataset, creation time,
   group) -- a partial of the daily export;
2. writes those partials to ``staging/snapshot_date=<day>/batch=<id>``,
   replacing any earlier attempt of the same batch, and notes the days it
   touched while writing;
3. rebuilds the export folder ``OUT/YYYY/MM/DD`` of every day the batch
   touched from all staged partials of that day (only that day's staging
   folder is listed, however many batches the stream has run).

The streaming checkpoint records which batches are committed, so a restart
resumes with the first uncommitted batch.  Replaying a batch rewrites the same
staging folder and the same day folders, so no row is ever counted or written
twice.  Rows of an earlier day that arrive late simply touch that day again.
State lives in files in the shared folder, not in executor memory, so it
survives lost executors and grows with the number of days, not with memory.
The final folders do not depend on arrival order or batch boundaries, because
every day folder is a sum over all rows of that day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stowage.functions.dates import date_text, epoch_day_text
from stowage.operators.replicas import disk_replicas
from stowage.sources import schemas
from stowage.sources.csv_io import dated_path, read_csv, write_all

_KEYS = ["snapshot_date", "node_name", "dataset_name", "replica_time_create", "br_user_group_id"]

# Staged partials as laid out under the staging folder (day and batch are
# folder names).
_STAGED = T.StructType(
    [
        T.StructField("node_name", T.StringType()),
        T.StructField("dataset_name", T.StringType()),
        T.StructField("replica_time_create", T.DoubleType()),
        T.StructField("br_user_group_id", T.LongType()),
        T.StructField("size", T.LongType()),
        T.StructField("batch", T.LongType()),
        T.StructField("snapshot_date", T.DateType()),
    ]
)


def _partials(rows: DataFrame) -> DataFrame:
    return disk_replicas(rows).groupBy(*_KEYS).agg(F.sum("block_bytes").alias("size"))


def _export_of(partials: DataFrame) -> DataFrame:
    days = partials.groupBy(*_KEYS).agg(F.sum("size").alias("size"))
    return days.select(
        date_text("snapshot_date").alias("date"),
        F.col("node_name").alias("site"),
        F.col("dataset_name").alias("dataset"),
        "size",
        epoch_day_text("replica_time_create").alias("replica_date"),
        F.col("br_user_group_id").alias("groupid"),
    )


class DailyExportWriter:
    """The ``foreachBatch`` function of the streaming export."""

    def __init__(self, out: str, staging: str):
        self.out = out.rstrip("/")
        self.staging = staging.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        days = Observation()
        partials = (
            _partials(batch)
            .withColumn("batch", F.lit(batch_id).cast("bigint"))
            .observe(days, F.collect_set("snapshot_date").alias("days"))
        )
        # Dynamic overwrite replaces exactly this batch's (day, batch) folders,
        # so a replayed batch leaves one copy of its partials.
        (
            partials.hint("rebalance", "snapshot_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("snapshot_date", "batch")
            .parquet(self.staging)
        )
        touched = sorted(d for d in days.get["days"] if d is not None)
        if touched:
            write_all({str(day): self.day_job(spark, day) for day in touched})

    def day_job(self, spark: SparkSession, day: _dt.date) -> tuple[DataFrame, str]:
        """One day's export rows, from every staged partial of that day, and
        the folder they replace.  Only that day's staging folder is listed."""
        day_partials = (
            spark.read.schema(_STAGED)
            .option("basePath", self.staging)
            .parquet(f"{self.staging}/snapshot_date={day.isoformat()}")
            .select(*_KEYS, "size")
        )
        return _export_of(day_partials), dated_path(self.out, day)


def start_replica_export_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the streaming export of snapshot files under ``source``.

    ``checkpoint`` holds the stream's progress and the staged partials (under
    ``checkpoint/staging``); keep it for the lifetime of ``out``.  With
    ``available_now`` the query processes what is present and stops; otherwise
    it runs every ``processing_time`` (default 1 minute).
    """
    reader = spark.readStream.schema(schemas.REPLICAS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name = _source_folder(spark, source)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    rows = reader.parquet(folder)
    writer = DailyExportWriter(out, f"{checkpoint.rstrip('/')}/staging")
    stream = (
        rows.writeStream.foreachBatch(writer)
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/progress")
    )
    if available_now:
        stream = stream.trigger(availableNow=True)
    else:
        stream = stream.trigger(processingTime=processing_time or "1 minute")
    return stream.start()


def _source_folder(spark: SparkSession, source: str) -> tuple[str, str | None]:
    """A file stream reads a folder: a single-file table is read as its
    folder restricted to that file name."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return str(path.getParent().toString()), path.getName()
    return source, None


def read_stream_export(spark: SparkSession, out: str) -> DataFrame:
    """Read every day folder written under ``out`` (``out/YYYY/MM/DD``); an
    export without any day yet reads as an empty table."""
    pattern = f"{out.rstrip('/')}/*/*/*"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    if not found:
        return spark.createDataFrame([], schemas.REPLICA_EXPORT)
    return read_csv(spark, pattern, schemas.REPLICA_EXPORT)
