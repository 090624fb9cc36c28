"""Lasting history of block copies, one row per unchanged stay at a site.

A stay is a longest run of snapshot days on which a copy is listed in the same
state.  The history is kept as two tables in one folder: ``stays``, and ``days``
with every snapshot day it covers, as a day can lie inside stays only.  An update
writes a new folder and leaves the old one as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

STATE = ("dataset", "size", "replica_time_create", "groupid")


def snapshot_days(replicas: DataFrame) -> DataFrame:
    return replicas.where(F.col("snapshot_date").isNotNull()).select("snapshot_date").distinct()


def _daily(replicas: DataFrame) -> DataFrame:
    """Each day's copies as stays of that one day."""
    state = F.max(
        F.struct(
            F.col("dataset_name").alias("dataset"),
            F.col("block_bytes").alias("size"),
            "replica_time_create",
            F.col("br_user_group_id").alias("groupid"),
        )
    )
    return (
        replicas.where(F.col("snapshot_date").isNotNull())
        .groupBy(F.col("node_name").alias("site"), "block_name", F.col("snapshot_date").alias("first_day"))
        .agg(state.alias("state"))
        .select("site", "block_name", "state.*", "first_day", F.col("first_day").alias("last_day"))
    )


def _joined(pieces: DataFrame, days: DataFrame) -> DataFrame:
    """Join stays that follow each other without a snapshot day between them
    and have the same state.  A copy has at most one piece per day."""
    following = F.lead("snapshot_date").over(Window.orderBy("snapshot_date"))  # one row per day
    after = days.select(F.col("snapshot_date").alias("last_day"), following.alias("next_day"))
    along = Window.partitionBy("site", "block_name").orderBy("first_day")
    goes_on = F.col("first_day").eqNullSafe(F.lag("next_day").over(along))
    for column in STATE:
        goes_on = goes_on & F.col(column).eqNullSafe(F.lag(column).over(along))
    return (
        pieces.join(F.broadcast(after), "last_day")
        .withColumn("begins", (~goes_on).cast("int"))
        .withColumn("stay", F.sum("begins").over(along))
        .groupBy("site", "block_name", *STATE, "stay")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
        .drop("stay")
    )


def replica_history(replicas: DataFrame) -> DataFrame:
    """``site, block_name, dataset, size, replica_time_create, groupid,
    first_day, last_day`` for every stay in the replica rows of any days."""
    return _joined(_daily(replicas), snapshot_days(replicas))


def write_history(replicas: DataFrame, out: str) -> str:
    """Write the history of the replica rows into the new folder ``out``."""
    replica_history(replicas).write.parquet(f"{out}/stays")
    snapshot_days(replicas).write.parquet(f"{out}/days")
    return out


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/stays")


def update_history(spark: SparkSession, folder: str, new_rows: DataFrame, out: str) -> str:
    """Write into the new folder ``out`` what a fresh run over the old and the
    new replica rows gives.

    New rows may be of later, earlier or already covered days.  A stay is cut
    where a new day falls inside it, which leaves it whole only if the new rows
    list the copy on that day too.  No stay is expanded into its days.
    """
    old_days = spark.read.parquet(f"{folder}/days")
    days = old_days.union(snapshot_days(new_rows)).distinct()
    by_day = Window.orderBy("snapshot_date")
    around = days.select(
        "snapshot_date",
        F.lag("snapshot_date").over(by_day).alias("before"),
        F.lead("snapshot_date").over(by_day).alias("after"),
    ).join(old_days, "snapshot_date", "left_anti")
    cuts = around.agg(F.array_sort(F.collect_list(F.struct("snapshot_date", "before", "after")))).first()[0]  # new days only
    stays = read_history(spark, folder)
    inside = F.filter(
        F.lit([]).cast("array<struct<snapshot_date: date, before: date, after: date>>")
        if not cuts
        else F.array(*[F.struct(*[F.lit(c[k]).cast("date").alias(k) for k in ("snapshot_date", "before", "after")]) for c in cuts]),
        lambda c: (c["snapshot_date"] > F.col("first_day")) & (c["snapshot_date"] < F.col("last_day")),
    )
    starts = F.concat(F.array("first_day"), F.col("inside")["after"])
    ends = F.concat(F.col("inside")["before"], F.array("last_day"))
    pieces = (
        stays.withColumn("inside", inside)
        .select("site", "block_name", *STATE, F.explode(F.arrays_zip(starts.alias("first_day"), ends.alias("last_day"))).alias("piece"))
        .select("site", "block_name", *STATE, "piece.*")
        .where("first_day <= last_day")
    )
    # Rows that an old stay covers already only repeat it.
    new, old = _daily(new_rows).alias("new"), pieces.alias("old")
    repeats = (
        F.col("new.site").eqNullSafe(F.col("old.site"))
        & F.col("new.block_name").eqNullSafe(F.col("old.block_name"))
        & F.col("new.first_day").between(F.col("old.first_day"), F.col("old.last_day"))
    )
    _joined(pieces.unionByName(new.join(old, repeats, "left_anti")), days).write.parquet(f"{out}/stays")
    days.write.parquet(f"{out}/days")
    return out
