"""Taking raw snapshot rows into a lasting table of block copies.

A copy is one (snapshot day, site, block).  Copies that the reports can place and
trust go to the table ``clean``, the others with their fault to ``quarantine``;
both lie in one folder, separated by snapshot day.  Which of several differing
rows of a copy stays depends on their content alone, so deliveries may come
late, repeatedly and in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.functions.names import tier_of
from stowage.sources.schemas import REPLICAS
from stowage.sources.workspace import folder_exists, remove_run_dir, run_dir

COPY = ("snapshot_date", "node_name", "block_name")
CHECKED = T.StructType([*REPLICAS, T.StructField("fault", T.StringType())])


def copy_fault() -> Column:
    """``name`` for a dataset name without a data tier, else ``time`` for a copy
    made after its snapshot day (UTC), else NULL."""
    day_ends = (F.unix_date("snapshot_date") + 1) * F.lit(86400.0)
    return F.when(tier_of("dataset_name").isNull(), "name").when(F.col("replica_time_create") >= day_ends, "time")


def checked_copies(rows: DataFrame) -> DataFrame:
    """One row per copy with all columns of ``replicas`` and its ``fault``."""
    rest = [c for c in REPLICAS.names if c not in COPY]
    copies = rows.groupBy(*COPY).agg(F.max(F.struct(*rest)).alias("copy")).select(*COPY, "copy.*")
    return copies.select(*REPLICAS.names, copy_fault().alias("fault"))


def read_intake(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The ``clean`` or ``quarantine`` table below ``folder``."""
    return spark.read.schema(CHECKED).parquet(f"{folder}/{table}").select(*CHECKED.names)


def _days(rows: DataFrame) -> set:
    return {r[0] for r in rows.select("snapshot_date").distinct().collect()}


def take_in(rows: DataFrame, folder: str) -> str:
    """Bring the tables below ``folder`` up to date with a delivery of raw rows.

    Only the snapshot days that the delivery touches are read and replaced.  They
    are merged in a staging table first; after a stop at any point, taking in the
    same delivery again completes the work.
    """
    spark = rows.sparkSession
    days = _days(rows)
    touched = F.col("snapshot_date").isin([d for d in days if d]) | F.col("snapshot_date").isNull()
    merged, before = rows.select(*REPLICAS.names), {}
    for table in ("clean", "quarantine"):
        before[table] = set()
        if folder_exists(spark, f"{folder}/{table}"):
            old = read_intake(spark, folder, table).where(touched)
            before[table] = _days(old)
            merged = merged.unionByName(old.drop("fault"))
    staging = run_dir(spark, "intake")
    try:
        table_of = F.when(F.col("fault").isNull(), "clean").otherwise("quarantine")
        checked_copies(merged).withColumn("table", table_of).write.partitionBy("table").parquet(staging)
        staged = spark.read.schema(T.StructType([*CHECKED, T.StructField("table", T.StringType())])).parquet(staging)
        for table, old_days in before.items():
            part = staged.where(F.col("table") == table).select(*CHECKED.names)
            by_day = part.hint("rebalance", "snapshot_date").write.mode("overwrite").partitionBy("snapshot_date")
            by_day.option("partitionOverwriteMode", "dynamic").parquet(f"{folder}/{table}")
            # a day whose last copy went to the other table has nothing to replace it
            for day in old_days - _days(part) if old_days else ():
                name = day or "__HIVE_DEFAULT_PARTITION__"
                part.drop("snapshot_date").limit(0).write.mode("overwrite").parquet(f"{folder}/{table}/snapshot_date={name}")
    finally:
        remove_run_dir(spark, staging)
    return folder
