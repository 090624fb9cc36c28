"""The daily disk-replica export and its CSV round trip.

One day's disk replicas are grouped by site, dataset, creation time and group
and written as CSV under ``OUT/YYYY/MM/DD``.  A rerun replaces only the folder
of the day it writes, so other days stay, and a rerun after a stop leaves
exactly one copy of the day's rows (Spark's commit protocol publishes a folder
only when its job succeeds).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.functions.params import DEFAULT_DAY, day_text, parse_day, parse_range
from stowage.operators.replicas import disk_replica_groups
from stowage.sources import schemas
from stowage.sources.csv_io import compact_csv, dated_path, read_csv, write_all, write_dated_csv
from stowage.sources.tables import Tables
from stowage.sources.workspace import folder_exists, remove_run_dir, run_dir


def replica_export_rows(tables: Tables, day=DEFAULT_DAY) -> DataFrame:
    """Export rows of one snapshot day (not written)."""
    return disk_replica_groups(tables.replicas_on(parse_day(day)))


def write_replica_export(tables: Tables, out: str, day=DEFAULT_DAY) -> str:
    """Write one day's export under ``out/YYYY/MM/DD``; returns that folder."""
    d = parse_day(day)
    return write_dated_csv(disk_replica_groups(tables.replicas_on(d)), out, d)


def replica_export_range_rows(tables: Tables, first, last) -> DataFrame:
    """Export rows of every snapshot day in ``[first, last]`` (not written)."""
    lo, hi = parse_range(first, last)
    return disk_replica_groups(tables.replicas(lo, hi))


def write_replica_export_range(tables: Tables, out: str, first, last) -> list[str]:
    """Write the export of every day in ``[first, last]``."""
    lo, hi = parse_range(first, last)
    return write_replica_export_days(tables.replicas(lo, hi), out, lo, hi)


def write_replica_export_days(replicas: DataFrame, out: str, first=None, last=None) -> list[str]:
    """Write the export of every day that has disk rows, one dated folder per
    day; returns the folders written.

    All days are aggregated in one pass and staged as a Parquet table
    partitioned by day in the shared folder; each day's folder is then
    written from its own partition only (several days at a time), so the
    snapshot is scanned once and each staged row is read once, however many
    days the range holds.  The staging table is removed at the end.

    A day from ``first`` to ``last`` without rows gets no folder; one that an
    earlier run left is replaced by an empty export.
    """
    spark = replicas.sparkSession
    staging = run_dir(spark, "replica_export_range")
    # Rebalance by day: adaptive execution merges small partitions and splits
    # a hot day into several files, so each day is written by a few tasks.
    disk_replica_groups(replicas).hint("rebalance", "date").write.partitionBy("date").parquet(staging)
    try:
        staged = spark.read.schema(schemas.REPLICA_EXPORT).parquet(staging)
        rows = staged.select(*schemas.REPLICA_EXPORT.fieldNames())
        days = {parse_day(r["date"]) for r in staged.select("date").distinct().collect()}
        jobs = {d: (rows.where(F.col("date") == day_text(d)), dated_path(out, d)) for d in sorted(days)}
        written = [path for _, path in jobs.values()]
        if first is not None and last is not None:
            lo, hi = parse_range(first, last)
            for d in (lo + _dt.timedelta(n) for n in range((hi - lo).days + 1)):
                if d not in days and folder_exists(spark, dated_path(out, d)):
                    jobs[d] = (rows.limit(0), dated_path(out, d))
        if jobs:
            write_all(jobs)
        return written
    finally:
        remove_run_dir(spark, staging)


def read_replica_export(spark, folder: str) -> DataFrame:
    """Read export part files back with the declared export schema."""
    return read_csv(spark, folder, schemas.REPLICA_EXPORT)


def compact_replica_export(spark, folder: str, out: str) -> str:
    """Merge an export folder's part files into one CSV with one header."""
    return compact_csv(spark, folder, out, schemas.REPLICA_EXPORT)
