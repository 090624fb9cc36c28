"""Block copies at sites: room left, what a lost site would cost, and copies
that matching by name overlooks.

A copy is one (site, block) of a snapshot day; rows that repeat it count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowage.functions.sites import is_disk_site
from stowage.sources.tables import CatalogTables

# Access-type labels of datasets that the catalog has withdrawn.
WITHDRAWN_LABELS = ("INVALID", "DELETED")


def disk_bytes_by_day(replicas: DataFrame) -> DataFrame:
    """``snapshot_date, site, size`` per disk site and day, each block once."""
    return (
        replicas.where(is_disk_site("node_name"))
        .groupBy("snapshot_date", F.col("node_name").alias("site"), "block_name")
        .agg(F.max("block_bytes").alias("bytes"))
        .groupBy("snapshot_date", "site")
        .agg(F.sum("bytes").alias("size"))
    )


def capacity_periods(capacities: DataFrame) -> DataFrame:
    """``site, applies_from, capacity, until`` per declaration of a disk site; it
    holds until the day before ``until``, or for good where that is NULL."""
    following = F.lead("applies_from").over(Window.partitionBy("site").orderBy("applies_from"))
    return (
        capacities.where(is_disk_site("site") & F.col("applies_from").isNotNull())
        .groupBy("site", "applies_from")
        .agg(F.max("disk_capacity").alias("capacity"))
        .withColumn("until", following)
        .where(F.col("capacity").isNotNull())
    )


def site_disk_headroom(replicas: DataFrame, capacities: DataFrame) -> DataFrame:
    """``snapshot_date, site, size, capacity, headroom`` per snapshot day and
    disk site that holds copies that day, has a declared capacity then, or both.

    A declaration holds from its first day until the site's next one.  Days and
    declarations are small tables, so they meet by range; the copies are summed
    first and meet one row per day and site.
    """
    sizes = disk_bytes_by_day(replicas)
    periods = capacity_periods(capacities)
    days = replicas.where(F.col("snapshot_date").isNotNull()).select("snapshot_date").distinct()
    holds = (F.col("applies_from") <= F.col("snapshot_date")) & (
        F.col("until").isNull() | (F.col("snapshot_date") < F.col("until"))
    )
    declared = days.join(periods, holds).select("snapshot_date", "site", "capacity")
    size = F.coalesce("size", F.lit(0).cast("bigint"))
    return sizes.join(declared, ["snapshot_date", "site"], "full").select(
        "snapshot_date",
        "site",
        size.alias("size"),
        "capacity",
        (F.col("capacity") - size).alias("headroom"),
    )


def site_loss_impact(replicas: DataFrame) -> DataFrame:
    """``site, blocks, size, sole_blocks, sole_size, datasets_hit`` per site of
    one day's rows: its copies, those that no other site has, and the datasets
    that these belong to."""
    copies = (
        replicas.where(F.col("node_name").isNotNull())
        .groupBy(F.col("node_name").alias("site"), "block_name")
        .agg(F.max("block_bytes").alias("bytes"), F.max("dataset_name").alias("dataset"))
    )
    # A block has at most one copy per site, so these windows stay small.
    sole = F.count(F.lit(1)).over(Window.partitionBy("block_name")) == 1
    zero = F.lit(0).cast("bigint")
    return (
        copies.withColumn("sole", sole)
        .groupBy("site")
        .agg(
            F.count(F.lit(1)).alias("blocks"),
            F.coalesce(F.sum("bytes"), zero).alias("size"),
            F.count_if("sole").alias("sole_blocks"),
            F.coalesce(F.sum(F.when(F.col("sole"), F.col("bytes"))), zero).alias("sole_size"),
            F.count_distinct(F.when(F.col("sole"), F.col("dataset"))).alias("datasets_hit"),
        )
    )


def lost_blocks(replicas: DataFrame, cat: CatalogTables, day: dt.date) -> DataFrame:
    """``block_name, site, last_day, dataset, size``: blocks that the catalog
    counts as VALID, that sites listed before ``day`` and none lists on it, with
    every site that listed them on their last day.

    ``replicas`` are the rows up to ``day``.  They are reduced to one row per
    block before the catalog is asked, and only lost blocks go on from there.
    """
    last = replicas.groupBy("block_name").agg(F.max("snapshot_date").alias("last_day")).where(F.col("last_day") < F.lit(day))
    valid = cat.access_types.where(F.col("dataset_access_type") == "VALID").select("instance", F.col("dataset_access_type_id").alias("d_dataset_access_type_id"))
    datasets = cat.datasets.join(valid, ["instance", "d_dataset_access_type_id"], "left_semi")
    blocks = cat.blocks.join(datasets.select("instance", F.col("d_dataset_id").alias("b_dataset_id")), ["instance", "b_dataset_id"], "left_semi")
    lost = last.join(blocks.select(F.col("b_block_name").alias("block_name")), "block_name", "left_semi")
    holders = replicas.groupBy("block_name", "snapshot_date", F.col("node_name").alias("site")).agg(
        F.max(F.struct("block_bytes", "dataset_name")).alias("copy")
    )
    return holders.join(lost.withColumnRenamed("last_day", "snapshot_date"), ["block_name", "snapshot_date"]).select(
        "block_name", "site", F.col("snapshot_date").alias("last_day"), F.col("copy.dataset_name").alias("dataset"), F.col("copy.block_bytes").alias("size")
    )


def catalog_replica_audit(replicas: DataFrame, cat: CatalogTables) -> DataFrame:
    """``finding, catalog_dataset, replica_dataset, blocks, size`` for what the
    catalog and one day's replicas do not agree on, matched by block name:

    * ``missing``: blocks of VALID datasets without any copy;
    * ``unknown``: copies of blocks that the catalog lacks;
    * ``renamed``: copies whose dataset name is none of the names that the
      catalog has for their block, once under each of those names.
    """
    blocks = cat.blocks.select(
        "instance",
        F.col("b_dataset_id").alias("dataset_id"),
        F.col("b_block_name").alias("block_name"),
        F.col("b_block_size").alias("bytes"),
    )
    datasets = cat.datasets.select(
        "instance",
        F.col("d_dataset_id").alias("dataset_id"),
        F.col("d_dataset").alias("catalog_dataset"),
        F.col("d_dataset_access_type_id").alias("dataset_access_type_id"),
    )
    named = blocks.join(datasets, ["instance", "dataset_id"], "left")
    valid = cat.access_types.where(F.col("dataset_access_type") == "VALID")
    copies = replicas.groupBy("node_name", "block_name", F.col("dataset_name").alias("replica_dataset")).agg(
        F.max("block_bytes").alias("bytes")
    )
    nothing = F.lit(None).cast("string")

    missing = (
        named.join(valid, ["instance", "dataset_access_type_id"], "left_semi")
        .join(copies, "block_name", "left_anti")
        .select(F.lit("missing").alias("finding"), "catalog_dataset", nothing.alias("replica_dataset"), "block_name", "bytes")
    )
    unknown = copies.join(blocks, "block_name", "left_anti").select(
        F.lit("unknown").alias("finding"), nothing.alias("catalog_dataset"), "replica_dataset", "block_name", "bytes"
    )
    # A block name has one catalog name per dataset that lists it: a few.
    names = named.groupBy("block_name").agg(F.collect_set(F.struct("catalog_dataset")).alias("names"))
    known = F.exists("names", lambda n: n["catalog_dataset"].eqNullSafe(F.col("replica_dataset")))
    renamed = (
        copies.join(names, "block_name")
        .where(~known)
        .select(F.lit("renamed").alias("finding"), F.explode("names").alias("name"), "replica_dataset", "block_name", "bytes")
        .select("finding", "name.catalog_dataset", "replica_dataset", "block_name", "bytes")
    )
    return (
        missing.unionByName(unknown)
        .unionByName(renamed)
        .groupBy("finding", "catalog_dataset", "replica_dataset")
        .agg(F.count_distinct("block_name").alias("blocks"), F.sum("bytes").alias("size"))
    )


def withdrawn_copies(replicas: DataFrame, cat: CatalogTables, labels=WITHDRAWN_LABELS) -> DataFrame:
    """``site, block_name, dataset, size`` for one day's copies of blocks that the
    catalog lists only under datasets with one of the withdrawn ``labels``.

    A block that any instance keeps, or whose dataset or access type is missing
    in any of them, is no candidate for deletion; nor is one the catalog lacks.
    """
    types = cat.access_types.where(F.col("dataset_access_type").isin(list(labels))).select(
        "instance", F.col("dataset_access_type_id").alias("d_dataset_access_type_id")
    )
    withdrawn = (
        cat.datasets.join(types, ["instance", "d_dataset_access_type_id"], "left_semi")
        .select("instance", F.col("d_dataset_id").alias("b_dataset_id"), F.lit(True).alias("withdrawn"))
        .distinct()
    )
    blocks = (
        cat.blocks.select("instance", "b_dataset_id", F.col("b_block_name").alias("block_name"))
        .join(withdrawn, ["instance", "b_dataset_id"], "left")
        .groupBy("block_name")
        .agg(F.every(F.coalesce("withdrawn", F.lit(False))).alias("all_withdrawn"))
        .where("all_withdrawn")
    )
    copies = replicas.join(blocks, "block_name", "left_semi").groupBy(F.col("node_name").alias("site"), "block_name")
    return copies.agg(F.max(F.struct("dataset_name", "block_bytes")).alias("copy")).select(
        "site", "block_name", F.col("copy.dataset_name").alias("dataset"), F.col("copy.block_bytes").alias("size")
    )
