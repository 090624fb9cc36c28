"""The streaming daily export: late rows, restarts and replayed batches."""

from __future__ import annotations

from pyspark.sql import functions as F

from stowage.operators.replicas import disk_replica_groups
from stowage.sources import schemas
from stowage.streaming import DailyExportWriter, read_stream_export, start_replica_export_stream
from tests.golden import write_golden_tables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _chunks(spark, tables_dir, source):
    """Append the replica table to ``source`` in three files: the last one
    holds rows of the earliest day, which therefore arrive late."""
    replicas = spark.read.schema(schemas.REPLICAS).parquet(f"{tables_dir}/replicas.parquet")
    dated = replicas.where(F.col("snapshot_date").isNotNull())
    days = sorted(r.snapshot_date for r in dated.select("snapshot_date").distinct().collect())
    early, late_days = days[0], days[1:]
    mid = late_days[len(late_days) // 2] if late_days else early
    parts = [
        replicas.where((F.col("snapshot_date") > early) & (F.col("snapshot_date") <= mid)),
        replicas.where(F.col("snapshot_date") > mid),
        replicas.where(F.col("snapshot_date") == early),
    ]
    return replicas, parts


def test_stream_matches_batch_export_after_late_rows_and_a_restart(spark, sf001, tmp_path):
    source, out, checkpoint = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    replicas, parts = _chunks(spark, sf001, source)

    parts[0].coalesce(2).write.mode("append").parquet(source)
    start_replica_export_stream(spark, source, out, checkpoint).awaitTermination()
    after_first = read_stream_export(spark, out).count()
    assert after_first > 0

    # A restart with the same checkpoint resumes with the files not yet seen.
    parts[1].coalesce(2).write.mode("append").parquet(source)
    parts[2].coalesce(1).write.mode("append").parquet(source)
    start_replica_export_stream(
        spark, source, out, checkpoint, max_files_per_trigger=1
    ).awaitTermination()

    expected = disk_replica_groups(replicas.where(F.col("snapshot_date").isNotNull()))
    assert rows(read_stream_export(spark, out)) == rows(expected)

    # Running again with nothing new changes nothing.
    start_replica_export_stream(spark, source, out, checkpoint).awaitTermination()
    assert rows(read_stream_export(spark, out)) == rows(expected)


def test_replaying_a_batch_writes_each_row_once(spark, tmp_path):
    tables = write_golden_tables(spark, str(tmp_path / "tables"))
    batch = spark.read.schema(schemas.REPLICAS).parquet(f"{tables}/replicas.parquet")
    writer = DailyExportWriter(str(tmp_path / "out"), str(tmp_path / "staging"))
    writer(batch, 0)
    writer(batch, 0)
    got = read_stream_export(spark, str(tmp_path / "out"))
    assert rows(got) == rows(disk_replica_groups(batch))
    day = got.where(F.col("date") == "20170228").agg(F.sum("size")).first()[0]
    assert day == 234


def test_stream_reads_a_table_partitioned_by_day(spark, tmp_path):
    tables = write_golden_tables(spark, str(tmp_path / "tables"))
    replicas = spark.read.schema(schemas.REPLICAS).parquet(f"{tables}/replicas.parquet")
    source = str(tmp_path / "replicas")
    replicas.write.partitionBy("snapshot_date").parquet(source)
    out = str(tmp_path / "out")
    start_replica_export_stream(spark, source, out, str(tmp_path / "ckpt")).awaitTermination()
    assert rows(read_stream_export(spark, out)) == rows(disk_replica_groups(replicas))


def test_a_stream_without_rows_reads_as_empty(spark, tmp_path):
    source = str(tmp_path / "in")
    spark.createDataFrame([], schemas.REPLICAS).write.parquet(source)
    out = str(tmp_path / "out")
    start_replica_export_stream(spark, source, out, str(tmp_path / "ckpt")).awaitTermination()
    empty = read_stream_export(spark, out)
    assert empty.columns == ["date", "site", "dataset", "size", "replica_date", "groupid"]
    assert empty.count() == 0
